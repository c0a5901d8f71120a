"""Composite sort keys for efficient min and max aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from foldwright.functions.expressions import quoted


@dataclass(frozen=True)
class SortKey:
    """A composite key with the same ordering as a struct of its columns, nulls first.

    Spark uses sort aggregation for structs but hash aggregation for numbers. Integer columns are
    therefore bit-packed into one BIGINT if their ranges fit; otherwise the key is a struct.

    Attributes:
        packed: the SQL expression for a row's key.
        fields: each packed column's name, type, minimum value, bit offset and mask.
    """

    packed: str
    fields: tuple[tuple[str, str, int, int, int], ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "SortKey":
        """Build a key from the types and value ranges of ``columns`` in ``df``."""
        names = [*map(quoted, columns)]
        dtypes = [df.schema[name].dataType for name in columns]
        struct_key = cls(f"struct({', '.join(names)})")
        if not all(isinstance(dtype, IntegralType) for dtype in dtypes):
            return struct_key
        ranges = df.selectExpr(
            *[f"array(min({name}), max({name}))" for name in names]
        ).first()
        exprs, fields, shift = [], [], 0
        for name, dtype, bounds in reversed([*zip(names, dtypes, ranges)]):
            min_value, max_value = (bound or 0 for bound in bounds)
            bits = (max_value - min_value + 1).bit_length()
            exprs.append(
                f"shiftleft(coalesce({name} - ({min_value}L) + 1, 0), {shift})"
            )
            fields.insert(
                0, (name, dtype.simpleString(), min_value, shift, 2**bits - 1)
            )
            shift += bits
        return cls(" | ".join(exprs), tuple(fields)) if shift < 64 else struct_key

    def unpacked(self, key_sql: str) -> str:
        """Return SQL that decodes ``key_sql`` into a struct of the original columns."""
        exprs = [
            f"{dtype}(nullif(shiftright({key_sql}, {shift}) & {mask}L, 0) - 1 + ({min_value}L)) AS {name}"
            for name, dtype, min_value, shift, mask in self.fields
        ]
        return f"struct({', '.join(exprs)})" if exprs else key_sql
