"""From delivered price rows to one clean bar per instrument and day.

Repeats are removed by an aggregate on symbol and date. It combines rows before the shuffle and
spreads an instrument over its days, so one that is exported again and again overloads no task.

Its hash tables hold the bars of a whole file split, and then of a whole shuffle partition. With
``partitions``, the rows are first dealt by symbol and date to that many tasks, which bounds both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from closecall.columns import BAR_COLUMNS, BAR_KEY, PRICES, require_columns
from closecall.functions.parsing import finite, is_finite

# The copies of one bar are spread over this many salts, one for each bit of a long.
_DUPLICATE_SALT_BUCKETS = 64


def conform_prices(price_rows: DataFrame) -> DataFrame:
    """Lower-case the column names and type the prices; open, high and low may be absent."""
    rows = price_rows.toDF(*(name.lower() for name in price_rows.columns))
    require_columns(rows, ["row_id", *BAR_KEY, "close"])
    prices = {
        name: (col(name) if name in rows.columns else lit(None)).try_cast("double")
        for name in PRICES
    }
    return rows.withColumns({"date": col("date").try_cast("date"), **prices})


def filter_valid_prices(rows: DataFrame) -> DataFrame:
    """The rows with a date and a finite close; other prices that are not finite become null."""
    usable = rows.where(col("date").isNotNull() & is_finite(col("close")))
    return usable.withColumns(
        {name: finite(col(name)) for name in ("open", "high", "low")}
    )


def deduplicate_bars(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per symbol and date, the prices and ``row_id`` of the usable row with the lowest id."""
    usable = filter_valid_prices(rows)
    if partitions:
        usable = usable.repartition(partitions, *BAR_KEY)
    # One aggregate per price, unlike one over a struct, keeps this a hash aggregation.
    prices = [min_by(name, "row_id").alias(name) for name in PRICES]
    return usable.groupBy(*BAR_KEY).agg(*prices, F.min("row_id").alias("row_id"))


def clean_bars(price_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """One bar per symbol and date: the first usable row in the source's order, whole."""
    return deduplicate_bars(conform_prices(price_rows), partitions).select(*BAR_COLUMNS)


def deduplicate_export_bars(rows: DataFrame, order: Column) -> DataFrame:
    """One bar per symbol and date from the valid lines of exports: the first by ``order``."""
    first = min_by(struct(*PRICES), order)
    return rows.groupBy(*BAR_KEY).agg(first.alias("bar")).select(*BAR_KEY, "bar.*")


def to_bar_versions(price_rows: DataFrame) -> DataFrame:
    """Each usable row as one version of its bar, ready for ``newest_bars``."""
    return filter_valid_prices(conform_prices(price_rows)).select(
        *BAR_COLUMNS, "row_id", "received_at", lit(1).cast("long").alias("n_versions")
    )


def get_latest_bar_versions(versions: DataFrame) -> DataFrame:
    """Per symbol and date, the version received last, then the one with the lowest ``row_id``.

    The result is again a set of versions, so stored bars can be merged with new deliveries.
    """
    recency = struct("received_at", bitwise_not("row_id").alias("reversed_id"))
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            max_by(struct(*PRICES, "row_id", "received_at"), recency).alias("bar"),
            F.sum("n_versions").alias("n_versions"),
        )
        .select(*BAR_KEY, "bar.*", "n_versions")
    )


def get_rejected_rows(price_rows: DataFrame) -> DataFrame:
    """Every row that ``clean_bars`` drops, as delivered, with ``reason`` and ``kept_row_id``."""
    rows = conform_prices(price_rows)
    defect = when(col("date").isNull(), "no_date").when(
        finite(col("close")).isNull(), "no_close"
    )
    unusable = rows.withColumn("reason", defect).where(col("reason").isNotNull())
    superseded = _find_duplicate_rows(rows.where(defect.isNull()))
    return unusable.unionByName(superseded, allowMissingColumns=True)


def _find_duplicate_rows(usable: DataFrame) -> DataFrame:
    """Compare each later copy of a bar with the first. Copies are salted, as they may be many."""
    salted = usable.withColumn(
        "_salt", pmod(F.hash("row_id"), lit(_DUPLICATE_SALT_BUCKETS))
    )
    prices = {name: finite(col(name)) for name in PRICES}
    repeated = (
        salted.groupBy(*BAR_KEY)
        .agg(
            array(*(min_by(price, "row_id") for price in prices.values())).alias(
                "_kept"
            ),
            F.min("row_id").alias("kept_row_id"),
            count("*").alias("_copies"),
            bit_or(expr("shiftleft(1L, _salt)")).alias("_salts_used"),
        )
        .where(col("_copies") > 1)
        .withColumn(
            "_salt", explode(sequence(lit(0), lit(_DUPLICATE_SALT_BUCKETS - 1)))
        )
        .where(getbit("_salts_used", "_salt") == 1)
    )
    same = array(*prices.values()) == col("_kept")
    return (
        salted.join(repeated, [*BAR_KEY, "_salt"])
        .where(col("row_id") != col("kept_row_id"))
        .withColumn("reason", when(same, "repeat").otherwise("conflict"))
        .drop("_salt", "_kept", "_copies", "_salts_used")
    )
