"""Per-column distribution drift between two survey waves.

A file of the right width can still have swapped columns, changed units or new codes. Codes are
compared by total variation distance and amounts by the Kolmogorov-Smirnov statistic. Both are
exact, and range from 0 for identical distributions to 1 for non-overlapping ones.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthledger.functions.aggregates import alias_columns
from hearthledger.operators.grouping import union_tables
from hearthledger.operators.ordered import with_running_totals
from hearthledger.schema import to_ddl, level_types, payload_types
from hearthledger.sources.scratch import create_local_df, materialize

Levels = Mapping[int, DataFrame]

WAVES = ("earlier", "later")
COLUMN_KEY = ("level", "column_name")
# Each unpivoted value is stored in the column that represents its type losslessly.
VALUE_TYPES = {"text": "string", "whole": "bigint", "number": "double"}
UNPIVOTED_SCHEMA = f"level int, wave string, column_name string, {to_ddl(VALUE_TYPES)}"


def classify_columns(level: int) -> dict[str, str]:
    """Classify a level's payload columns and multiplier as either 'code' or 'amount'."""
    dtypes = level_types(level)
    return {
        name: "code" if dtypes[name] == "string" or name.endswith("_code") else "amount"
        for name in (*payload_types(level), "multiplier")
    }


def compute_column_drift(
    spark: SparkSession, earlier: Levels, later: Levels
) -> DataFrame:
    """Return null rates, `distance` and `new_codes` per column of the levels in both waves.

    Each level is scanned once and reduced to value counts. Cumulative counts are computed in
    slices, so no column is processed by a single task. The distance is null if either wave has no
    non-null values.
    """
    levels = sorted(earlier.keys() & later.keys())
    waves = zip(WAVES, (earlier, later))
    long_dfs = [
        _unpivot_level(tables[level], level, wave)
        for wave, tables in waves
        for level in levels
    ]
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in VALUE_TYPES)
    value_counts = materialize(
        union_tables([create_local_df(spark, [], UNPIVOTED_SCHEMA), *long_dfs])
        .groupBy(*COLUMN_KEY, *VALUE_TYPES)
        .agg(*(F.expr(f"count_if(wave = '{wave}') AS {wave}_rows") for wave in WAVES))
        .selectExpr(
            "*", *(f"IF({has_value}, {wave}_rows, 0) AS {wave}" for wave in WAVES)
        )
    )

    def build_share_diff_sql(count_template: str) -> str:
        shares = (
            f"try_divide({count_template.format(wave)}, {wave}_total)" for wave in WAVES
        )
        return f"abs({' - '.join(shares)})"

    metric_exprs = {
        **{
            f"{w}_null_pct": f"try_divide(100 * sum({w}_rows - {w}), sum({w}_rows))"
            for w in WAVES
        },
        "variation": f"sum({build_share_diff_sql('{0}')}) / 2",
        "widest_gap": f"max({build_share_diff_sql('{0}_before + {0}')})",
        "new_values": "count_if(later > 0 AND earlier = 0)",
    }
    metrics = (
        with_running_totals(value_counts, COLUMN_KEY, list(VALUE_TYPES), WAVES)
        .groupBy(*COLUMN_KEY)
        .agg(*alias_columns({name: F.expr(sql) for name, sql in metric_exprs.items()}))
    )
    column_kinds = [
        (level, name, kind)
        for level in levels
        for name, kind in classify_columns(level).items()
    ]
    column_metadata = create_local_df(
        spark, column_kinds, "level int, column_name string, kind string"
    )
    return column_metadata.join(metrics, list(COLUMN_KEY), "left").selectExpr(
        *column_metadata.columns,
        *(f"{wave}_null_pct" for wave in WAVES),
        "IF(kind = 'code', variation, widest_gap) AS distance",
        "IF(kind = 'code', ifnull(new_values, 0), NULL) AS new_codes",
    )


def _unpivot_level(df: DataFrame, level: int, wave: str) -> DataFrame:
    def build_struct_sql(name: str) -> str:
        target_type = {"int": "bigint"}.get(
            declared_type := level_types(level)[name], declared_type
        )
        field_exprs = (
            f"CAST({name if data_type == target_type else 'NULL'} AS {data_type}) AS {field}"
            for field, data_type in VALUE_TYPES.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(field_exprs)})"

    structs_sql = ", ".join(map(build_struct_sql, classify_columns(level)))
    return df.selectExpr(
        f"{int(level)} AS level", f"'{wave}' AS wave", f"inline(array({structs_sql}))"
    )
