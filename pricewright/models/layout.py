"""Assemble MLlib feature vectors from training set rows.

MLlib caches every vector slot of every row and scans it at each tree level, even if it is 0. To
save slots, two mutually exclusive indicators of a column are packed into one: -1 for the first, 1
for the second, 0 for neither. The slot's two thresholds give the same splits as two 0/1 columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import literal_array, quoted
from pricewright.operators.features import IDENTIFIERS, LABEL
from pricewright.operators.one_hot import EncodedTable, Vocabulary
from pricewright.operators.profiling import numeric_columns
from pricewright.sources.schemas import require_columns

# MLlib trees do not support missing values. A sentinel below every real value lets a single split
# isolate them, and attributes that split's gain to the feature itself.
_MISSING_SENTINEL = -1e30


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature names in vector order: numeric columns, then one-hot indicators.

    `places` holds each indicator's 1-based slot, counted after the numeric slots and signed by the
    value it writes there. If omitted, each indicator gets its own slot.
    """

    numeric: Sequence[str]
    encoded: Sequence[str]
    indicators: Sequence[str]
    places: Sequence[int] | None = None

    @classmethod
    def of(cls, train_set: EncodedTable) -> "FeatureLayout":
        """Build a layout of all numeric and encoded columns except the label and identifiers."""
        signed_slots: list[int] = []
        for values in train_set.vocabulary.values.values():
            start = abs(signed_slots[-1]) + 1 if signed_slots else 1
            signed_slots += [
                (start + n // 2) * (1 if n % 2 else -1) for n in range(len(values))
            ]
        return cls(
            [
                name
                for name in numeric_columns(train_set)
                if name not in (LABEL, *IDENTIFIERS)
            ],
            list(train_set.vocabulary.values),
            [indicator.name for indicator in train_set.vocabulary.indicators],
            signed_slots,
        )

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicators]

    def split_feature(self, slot: int, below_zero: bool) -> str:
        """Return the feature a split tests, given its slot and the sign of its threshold."""
        if slot < len(self.numeric):
            return self.numeric[slot]
        indicator_slot = slot - len(self.numeric) + 1
        names = [
            name
            for name, signed in self._place_of.items()
            if abs(signed) == indicator_slot
        ]
        return names[0 if below_zero else -1]

    def with_vectors(self, table: EncodedTable) -> DataFrame:
        """Add the `features` vector.

        Features are resolved by name, so column order does not matter and the table's vocabulary
        may be newer than the model's. Unseen categories set no indicator.
        """
        df = table.rows
        require_columns(
            df.columns, [*self.numeric, *self.encoded], "the table to score"
        )
        imputed_sql = ", ".join(
            f"IF(abs(double({name})) < {-_MISSING_SENTINEL}, double({name}), {_MISSING_SENTINEL})"
            for name in map(quoted, self.numeric)
        )
        slots = F.concat(
            F.expr(f"array({imputed_sql})"), *self._indicator_slots(table.vocabulary)
        )
        return df.withColumn("features", array_to_vector(slots))

    @cached_property
    def _place_of(self) -> dict[str, int]:
        return dict(
            zip(self.indicators, self.places or range(1, len(self.indicators) + 1))
        )

    def _indicator_slots(self, vocabulary: Vocabulary) -> list[Column]:
        """Return the array columns that concatenate to form the indicator part of the vector."""
        zero, segments, offset = F.lit(0.0), [], 0
        for column in filter(vocabulary.values.get, self.encoded):
            slots = [
                self._place_of.get(ind.name, 0)
                for ind in vocabulary.indicators_of(column)
            ]
            if last_slot := max(map(abs, slots)):
                signed_slot = F.get(literal_array([0, *slots], "int"), quoted(column))
                slot = F.greatest(F.abs(signed_slot), F.lit(offset + 1))
                value = F.array(F.coalesce(F.signum(signed_slot), zero))
                left_pad = slot - (offset + 1)
                right_pad = last_slot - slot
                segments += [
                    F.array_repeat(zero, left_pad),
                    value,
                    F.array_repeat(zero, right_pad),
                ]
                offset = last_slot
        trailing_pad = max(map(abs, self._place_of.values()), default=0) - offset
        # `array_compact` excludes this step from whole-stage codegen. Fused with the scan, it
        # generates a method too large for the JIT compiler and runs at less than half the speed.
        return [*segments, F.array_compact(F.array_repeat(zero, trailing_pad))]
