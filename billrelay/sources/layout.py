"""Table schema definitions, used to validate input and conform output."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class Layout:
    """A table's name and schema.

    Bill record tables also declare a primary key (``key``), a foreign key to the ledger (``owner``), and
    their non-nullable columns (``required``).
    """

    name: str
    ddl: str
    key: str | None = None
    owner: str | None = None
    required: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)

    @property
    def types(self) -> dict[str, str]:
        """Column names mapped to SQL types, in schema order."""
        return {field.name: field.dataType.simpleString() for field in self.schema}

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def check(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the declared columns and types, and return it. Extra columns are allowed.

        Simply reading with an explicit schema would fill a missing column with nulls and silently drop bills.
        """
        actual_types = {name.lower(): sql_type for name, sql_type in df.dtypes}
        mismatches = [
            f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
            for name, sql_type in self.types.items()
            if actual_types.get(name) != sql_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df

    def conform(
        self,
        df: DataFrame,
        column_exprs: Mapping[str, Column | str | None],
        *,
        nullable: Collection[str] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Project and cast ``df`` to this schema, followed by the columns in ``keep``.

        ``column_exprs`` maps a column name to a Column, a SQL expression, or None for null.
        Unmapped columns are selected by name. Null strings become '' except in the ``nullable`` columns.
        """
        computed_cols, select_exprs = {}, []
        for name, sql_type in self.types.items():
            expr = column_exprs.get(name, name)
            if isinstance(expr, Column):
                computed_cols[f"_{name}"], expr = expr, f"_{name}"
            cast_expr = f"CAST({expr or 'NULL'} AS {sql_type})"
            fill_nulls = sql_type == "string" and name not in nullable
            select_exprs.append(
                f"coalesce({cast_expr}, '') AS {name}"
                if fill_nulls
                else f"{cast_expr} AS {name}"
            )
        return df.withColumns(computed_cols).selectExpr(*select_exprs, *keep)
