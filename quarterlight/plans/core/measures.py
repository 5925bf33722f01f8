"""Mapping from statement JSON payload keys to core measure columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.functions import json_text
from quarterlight.functions.expressions import nested_literal, with_column_no_inline
from quarterlight.functions.parsing import strict_double
from quarterlight.plans.core.statement_columns import STATEMENT_COLUMNS
from quarterlight.sources.folder import read_parquet_or_csv

# Row limit for collecting the map to the driver. The map determines a plan's columns, so it is read before planning.
MAX_MAP_ROWS = 20_000


def read_measure_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the measure map configuration from a Parquet table or a CSV file with a header."""
    df = read_parquet_or_csv(spark, path, "measure map")
    return df.select(
        "statement_type", "payload_key", "measure", F.col("priority").cast("int")
    )


def _place(statement_type: str, measure: str) -> int:
    return [*STATEMENT_COLUMNS.get(statement_type, []), measure].index(measure)


@dataclass(frozen=True)
class MeasureMap:
    """Candidate payload keys for each statement type and measure, in priority order."""

    keys: Mapping[str, Mapping[str, Sequence[str]]]

    @classmethod
    def from_table(cls, df: DataFrame) -> "MeasureMap":
        """Build the map from a configuration table with one row per statement type and payload key, in any order.

        Measures follow the order of ``STATEMENT_COLUMNS``. Unlisted measures come last, sorted by name.
        """
        rows = df.select("statement_type", "measure", "priority", "payload_key").take(
            MAX_MAP_ROWS + 1
        )
        if len(rows) > MAX_MAP_ROWS:
            raise InvalidInputError(
                f"the measure map has more than {MAX_MAP_ROWS} rows"
            )
        keys: dict[str, dict[str, list[str]]] = {}
        for row in sorted(
            rows,
            key=lambda row: (
                row.statement_type,
                _place(row.statement_type, row.measure),
                row,
            ),
        ):
            keys.setdefault(row.statement_type, {}).setdefault(row.measure, []).append(
                row.payload_key
            )
        return cls(keys)

    @property
    def statement_types(self) -> list[str]:
        """The statement types that the map covers."""
        return list(self.keys)

    def measures(self, statement_type: str) -> list[str]:
        """Return a statement type's measure names in ``measure_values`` order."""
        return list(self.keys.get(statement_type, {}))

    def only(self, measures_by_type: Mapping[str, Sequence[str]]) -> "MeasureMap":
        """Return a map restricted to the given measures, so no other keys are parsed. Unmapped measures are null."""
        return MeasureMap(
            {
                statement_type: {
                    name: self.keys.get(statement_type, {}).get(name, [])
                    for name in names
                }
                for statement_type, names in measures_by_type.items()
            }
        )

    def only_types(self, statement_types: Iterable[str]) -> "MeasureMap":
        """Return a map restricted to the given statement types, with all their measures."""
        return self.only(
            {
                statement_type: self.measures(statement_type)
                for statement_type in statement_types
            }
        )

    def measure_at(self, index: Column) -> Column:
        """Return the measure name at an index of ``measure_values`` for the row's ``statement_type``."""
        names_by_type = nested_literal(
            {
                statement_type: self.measures(statement_type)
                for statement_type in self.keys
            },
            "map<string,array<string>>",
        )
        return names_by_type[F.col("statement_type")][index]

    def with_values(self, statements: DataFrame) -> DataFrame:
        """Filter to the mapped statement types and replace ``payload`` with a ``measure_values`` array.

        The array has one double per measure of the row's type: the first numeric value among its keys, or null.
        Values are parsed as JSON numbers where possible, falling back to strings for quoted or invalid values.
        """
        payload = F.col("payload")
        numeric_values = self._by_type(
            lambda keys: json_text.extract_numbers(payload, keys), "array<double>"
        )
        string_values = self._by_type(
            lambda keys: json_text.extract_strings(payload, keys), "array<string>"
        )
        values_by_key = F.coalesce(
            F.when(json_text.has_unquoted_numbers(payload), numeric_values),
            F.transform(string_values, strict_double),
            F.array_repeat(F.lit(None).cast("double"), self._by_type(len, "int")),
        )
        mapped_statements = statements.filter(
            F.col("statement_type").isin(self.statement_types)
        )
        parsed = with_column_no_inline(mapped_statements, "_by_key", values_by_key)
        return parsed.withColumn("measure_values", self._by_measure()).drop(
            "payload", "_by_key"
        )

    def _payload_keys(self, statement_type: str) -> list[str]:
        return list(
            dict.fromkeys(
                key
                for candidate_keys in self.keys[statement_type].values()
                for key in candidate_keys
            )
        )

    def _by_type(
        self, build_expr: Callable[[list[str]], Column | int], data_type: str
    ) -> Column:
        """Build a CASE expression that applies ``build_expr`` to the payload keys of the row's statement type."""
        case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
        for statement_type in self.keys:
            case_expr = case_expr.when(
                F.col("statement_type") == statement_type,
                build_expr(self._payload_keys(statement_type)),
            )
        return case_expr

    def _by_measure(self) -> Column:
        """Coalesce ``_by_key`` into one value per measure. This is a no-op for most statement types."""
        values = F.col("_by_key")
        for statement_type, keys_by_measure in self.keys.items():
            keys = self._payload_keys(statement_type)
            if list(keys_by_measure.values()) != [[key] for key in keys]:
                candidate_exprs = [
                    [f"_by_key[{keys.index(key)}]" for key in candidate_keys]
                    for candidate_keys in keys_by_measure.values()
                ]
                coalesce_sql = ", ".join(
                    f"coalesce({', '.join([*exprs, 'double(NULL)'])})"
                    for exprs in candidate_exprs
                )
                values = F.when(
                    F.col("statement_type") == statement_type,
                    F.expr(f"array({coalesce_sql})"),
                ).otherwise(values)
        return values
