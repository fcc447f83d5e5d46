import random

from pricewright.llm.line_dedup import remove_repeated_lines
from pricewright.llm.queries import deduplicated_lines, read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, uses_python_workers, with_conflicting_columns


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen_windows, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\v\f\r")
        ]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[index].strip(" \t\v\f\r") for index in window_indices)
            if window in seen_windows:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result.append((doc_id, deduped_text, len(lines), len(removed_indices)))
    return result


def test_generated_documents_match_brute_force_without_python_workers(
    spark, sample_dir
):
    rows = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    result = deduplicated_lines(spark, sample_dir)
    assert not uses_python_workers(result)
    assert_same_rows(result, brute_force_line_dedup(rows))


def test_repetitive_and_long_texts_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", " a\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 12))))
        for doc_id in range(80)
    ]
    rows.append((80, "\n".join(str(number % 70_000) for number in range(100_000))))
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)), brute_force_line_dedup(rows)
    )


def test_handles_edge_case_rows(spark):
    original_text = "a\nb\nc\nd"
    rows = [
        (2, original_text),
        (2, original_text),
        (3, "x\nb\n\nc\nd\ny"),
        (4, "a\nb"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, original_text)]), "lines", "n_lines", "a.b"
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "n_lines",
        "n_lines_removed",
        "lines",
        "a.b",
    ]
    expected = [(2, original_text, 4, 0)] * 2 + [(3, "x\ny", 6, 4), (4, "a\nb", 2, 0)]
    expected += [(5, None, 0, 0), (6, "", 1, 0), (None, "", 4, 4)]
    assert_same_rows(result, [(*row, "clash", "clash") for row in expected])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
