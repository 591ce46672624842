"""Estimate price and expenditure elasticities of food demand (following Deaton, 1988).

The survey records no prices, and a household's unit value also reflects its choice of quality.
Each food's price is therefore taken as the median unit value in the village or urban block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthledger.operators.distribution import RURAL_OR_URBAN
from hearthledger.operators.gathering import estimate_num_partitions
from hearthledger.operators.joins import null_safe_join, with_household_columns
from hearthledger.operators.ordered import with_running_totals
from hearthledger.sources.scratch import materialize_lookup

MIN_VARIANCE = 1e-6
MAX_SQUARED_CORRELATION = 0.99
# Maximum number of food lines per FSU to rank in a single task.
MAX_LINES_IN_TASK = 50_000

QUANTITY = "total_consumption_quantity"
VALUE = "total_consumption_value_rs"
FSU_KEY = ("fsu_serial_no", "sector")
MARKET_KEY = (*FSU_KEY, "item_code")
# p, m and y denote log price, log MPCE and log per-capita quantity.
REGRESSION_TERMS = {"w": "1", "m": "m", "y": "y", "mm": "m * m", "my": "m * y"}


def estimate_price_elasticities(master: DataFrame, food: DataFrame) -> DataFrame:
    """Regress log per-capita quantity on log price and log MPCE, with weights, per sector and food.

    Slopes are null if a regressor has near-zero variance or the two are collinear. Regression terms
    are carried with the unit values through the median computation to avoid joining lines twice.
    Regular FSUs are ranked within a single task, while skewed FSUs are range-partitioned. Both
    inputs are scanned more than once.
    """
    item_key = ["sector", "item_code"]
    households = master.filter(f"{RURAL_OR_URBAN} AND final_weight > 0 AND mpce > 0")
    lines = food.filter(f"item_code IS NOT NULL AND {QUANTITY} > 0 AND {VALUE} > 0")
    fsu_counts = lines.groupBy(*FSU_KEY).count()
    skewed_fsus = materialize_lookup(
        fsu_counts.filter(F.col("count") > MAX_LINES_IN_TASK).drop("count")
    )

    def get_purchases(how: str) -> DataFrame:
        filtered_dfs = (
            null_safe_join(df, skewed_fsus, FSU_KEY, how) for df in (lines, households)
        )
        return with_household_columns(*filtered_dfs, "mpce", "household_size")

    num_partitions = estimate_num_partitions(food.sparkSession, lines.count())
    markets = _aggregate_markets(
        _rank_within_partitions(get_purchases("left_anti"), num_partitions)
    )
    if not skewed_fsus.isEmpty():
        markets = markets.unionByName(
            _aggregate_markets(_rank_across_partitions(get_purchases("left_semi")))
        )

    terms = {name: name for name in REGRESSION_TERMS} | {
        "p": "p * w",
        "pp": "p * p * w",
    }
    terms |= {"pm": "p * m", "py": "p * y"}
    covariances = (
        f"{a}{b} - {a} * {b} AS {a}{b}" for a, b in ("pp", "mm", "pm", "py", "my")
    )
    is_solvable = f"least(pp, mm) >= {MIN_VARIANCE} AND pm * pm <= {MAX_SQUARED_CORRELATION} * pp * mm"
    determinant = f"IF({is_solvable}, pp * mm - pm * pm, NULL)"
    return (
        markets.groupBy(*item_key)
        .agg(
            F.sum("lines").alias("food_lines"),
            *(
                F.expr(f"sum({term}) / sum(w) AS {name}")
                for name, term in terms.items()
            ),
        )
        .selectExpr(*item_key, "food_lines", *covariances)
        .selectExpr(
            *item_key,
            "food_lines",
            f"(py * mm - my * pm) / {determinant} AS price_elasticity",
            f"(my * pp - py * pm) / {determinant} AS spend_elasticity",
        )
    )


def _compute_unit_values(purchases: DataFrame) -> DataFrame:
    """Compute each purchase's unit value (`paid`), line count and weighted `REGRESSION_TERMS`."""
    with_logs = purchases.selectExpr(
        "*", "ln(mpce) AS m", f"ln({QUANTITY} / household_size) AS y"
    )
    terms = (f"weight * {term} AS {name}" for name, term in REGRESSION_TERMS.items())
    return with_logs.selectExpr(
        *MARKET_KEY, f"{VALUE} / {QUANTITY} AS paid", "listings AS lines", *terms
    )


def _rank_within_partitions(purchases: DataFrame, num_partitions: int) -> DataFrame:
    """Rank unit values within each market, adding `lines_before` and `lines_total`."""
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("paid")
    running_window = market_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = market_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Derive the terms after the shuffle: the raw amounts take fewer columns and compress better.
    return _compute_unit_values(purchases.repartition(num_partitions, *FSU_KEY)).select(
        "*",
        (F.sum("lines").over(running_window) - F.col("lines")).alias("lines_before"),
        F.sum("lines").over(full_window).alias("lines_total"),
    )


def _rank_across_partitions(purchases: DataFrame) -> DataFrame:
    """Like `_rank_within_partitions`, but for markets of any size. Equal unit values are merged."""
    sums = (F.sum(name).alias(name) for name in ("lines", *REGRESSION_TERMS))
    merged = _compute_unit_values(purchases).groupBy(*MARKET_KEY, "paid").agg(*sums)
    return with_running_totals(merged, MARKET_KEY, ["paid"], ["lines"])


def _aggregate_markets(ranked: DataFrame) -> DataFrame:
    """Compute each market's log median unit value `p`, and sum `lines` and `REGRESSION_TERMS`."""
    lower, upper = (
        f"max(IF(lines_before <= {rank}, paid, NULL))"
        for rank in ("(lines_total - 1) DIV 2", "lines_total DIV 2")
    )
    return ranked.groupBy(*MARKET_KEY).agg(
        F.expr(f"ln(({lower} + {upper}) / 2) AS p"),
        *(F.sum(name).alias(name) for name in ("lines", *REGRESSION_TERMS)),
    )
