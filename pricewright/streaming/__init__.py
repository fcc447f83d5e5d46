"""Structured Streaming jobs.

Each job reads tables as file streams and writes its results and checkpoint to one store under
`output_dir`. By default it processes all available data and returns the stored result. When
restarted on the same folder, it resumes from the checkpoint. If its `Pace` sets a trigger interval,
it keeps running.
"""
