"""Where the history came from: the fate of every feed row, lost vendor ids, and what was believed on each past day."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorvault.functions.cleanse import read_int
from vendorvault.operators.dedup import latest_per_key
from vendorvault.operators.scd2 import apply_feed, drop_repeated_feed_rows, fold_feed, folded_rows, is_open_version
from vendorvault.plans.feeds import utc_day
from vendorvault.plans.ingest import FEED_ORDER, cleanse_feed, cleanse_rows, loaded_feed_rows
from vendorvault.plans.landing import parse_csv_lines
from vendorvault.plans.pipeline import all_feed_rows
from vendorvault.schema import HISTORY_COLUMNS, OPEN_END, RAW_COLUMNS, TRACKED_COLUMNS, VENDOR_COLUMNS
from vendorvault.session import checkpoint_dir
from vendorvault.sources import tables
from vendorvault.sources.warehouse import Warehouse


def trace_feed_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """What became of every received feed row, and the key of the vendor version that it opened.

    A row is ``rejected`` without a usable vendor id and ``superseded`` if another row of that vendor and
    feed day counted. The others were ``new``, ``changed`` or ``unchanged`` against the history at that
    time. The feed is applied on the way; history and trace are stored.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    stored = tables.vendor_history(spark, folder)
    received = loaded_feed_rows(spark, folder)
    warehouse.write("traced_feed", cleanse_feed(received))
    kept = warehouse.read("traced_feed")
    applied, events = apply_feed(stored, kept.drop(*FEED_ORDER), return_events=True)
    warehouse.write("history", applied)

    largest = stored.agg(F.max("VENDOR_SK")).first()[0] or 0
    opened = warehouse.read("history").filter(F.col("VENDOR_SK") > largest).select("VENDOR_ID", F.col("START_DATE").alias("FEED_DAY"), "VENDOR_SK")
    outcome = events.select("VENDOR_ID", F.col("day").alias("FEED_DAY"), F.when(F.col("is_new"), "new").otherwise("changed").alias("_outcome"))
    of_day = ["VENDOR_ID", "FEED_DAY"]
    judged = kept.select("feed_file", "src_line", *of_day).join(outcome, of_day, "left").join(opened, of_day, "left")
    judged = judged.select("feed_file", "src_line", F.coalesce("_outcome", F.lit("unchanged")).alias("_outcome"), "VENDOR_SK")

    lines = received.select("feed_file", "src_line", "FEED_DAY", read_int("vendor_id").alias("VENDOR_ID")).distinct()
    fate = F.when(F.col("VENDOR_ID").isNull(), F.lit("rejected")).otherwise(F.coalesce("_outcome", F.lit("superseded")))
    trace = lines.join(judged, ["feed_file", "src_line"], "left")
    warehouse.write("feed_trace", trace.select("feed_file", "src_line", "FEED_DAY", "VENDOR_ID", fate.alias("fate"), "VENDOR_SK"))
    return warehouse.read("feed_trace")


def history_as_known(history: DataFrame, received: DataFrame, since: dt.date) -> DataFrame:
    """Every version that ``history`` and the feed held on any day from ``since`` on, with the days on which they did.

    ``received`` holds cleansed feed rows with their ``FEED_ORDER``; a row is known from the UTC date of
    its ``loaded_at``. Only days on which a vendor's own rows came in can change what was known about
    it, so each vendor is folded once for each of these days. Rows that never tell anything new are left
    out before, with their days. VENDOR_SK is NULL for added versions.
    """
    checkpoint_dir(history.sparkSession)
    known = F.greatest(utc_day("loaded_at"), F.lit(since))
    arrived = latest_per_key(received.withColumn("_from", known), ["VENDOR_ID", "FEED_DAY", "_from"], FEED_ORDER)
    following = F.lead("_from").over(Window.partitionBy("VENDOR_ID", "FEED_DAY").orderBy("_from"))
    arrived = arrived.withColumn("_to", F.coalesce(F.date_sub(following, 1), F.lit(OPEN_END)))
    telling = drop_repeated_feed_rows(arrived, "VENDOR_ID", "FEED_DAY", TRACKED_COLUMNS, known_from="_from")
    feed = telling.select("FEED_DAY", *VENDOR_COLUMNS, F.struct(F.col("_from").alias("day"), F.col("_to").alias("to")).alias("_known")).checkpoint(eager=True)
    closed, state = fold_feed(history, feed, since=since)

    # A version's runs of days are read off its sorted rows: only the first and last row of a run go on, then the first takes the end.
    held = Window.partitionBy(*HISTORY_COLUMNS).orderBy("n")
    rows = folded_rows(state).select(*HISTORY_COLUMNS, "_known.*")
    rows = rows.withColumn("_run", F.col("n") - F.row_number().over(held))
    is_first, is_last = (~F.col("_run").eqNullSafe(beside("_run").over(held)) for beside in (F.lag, F.lead))
    ends = rows.withColumns({"_first": is_first, "_last": is_last}).filter("_first or _last")
    until = F.when(F.col("_last"), F.col("to")).otherwise(F.lead("to").over(held))
    folded = ends.withColumn("KNOWN_TO", until).filter("_first").select(*HISTORY_COLUMNS, F.col("day").alias("KNOWN_FROM"), "KNOWN_TO")
    unmentioned = history.filter(is_open_version()).join(feed.select("VENDOR_ID").distinct(), "VENDOR_ID", "left_anti")
    always = closed.unionByName(unmentioned.select(*HISTORY_COLUMNS))
    return folded.unionByName(always.select("*", F.lit(since).alias("KNOWN_FROM"), F.lit(OPEN_END).alias("KNOWN_TO")))


def vendor_history_as_known(spark: SparkSession, folder: str, warehouse: Warehouse | None = None, since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Store what the warehouse believed on each past day, to explain old reports after late files have corrected the history.

    The rows whose KNOWN_FROM to KNOWN_TO contains a day are the history as it was known then.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    rows = cleanse_rows(all_feed_rows(spark, folder).filter("loaded_at is not null"), ["FEED_DAY", *FEED_ORDER])
    warehouse.write("received_feed", rows.filter(F.col("VENDOR_ID").isNotNull()))
    warehouse.write("history_as_known", history_as_known(tables.vendor_history(spark, folder), warehouse.read("received_feed"), since))
    return warehouse.read("history_as_known")


_ITEMS = ["_id", "_name", "_email", "_phone"]


def _items(vendor_id: Column) -> list[Column]:
    """The four items on which a row and a vendor can agree, as text; an empty one agrees with nothing."""
    columns = [vendor_id.cast("string"), F.col("VENDOR_NAME"), F.col("CONTACT_EMAIL"), F.col("PHONE")]
    return [F.when(c != "", c).alias(name) for c, name in zip(columns, _ITEMS, strict=True)]


def _shared(sets: list[tuple[str, ...]]) -> Column:
    """One element for each of the given sets of items that is complete in a row."""
    return F.array_compact(F.array(*[
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in names]), F.struct(F.lit(i).alias("i"), F.array(*names).alias("values")))
        for i, names in enumerate(sets)
    ]))


def find_vendors(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` of the four items with ``found_vendor_id`` and ``evidence``.

    Two rows that agree in two items or more share a pair of them, so candidates are joined on pairs:
    a name that thousands of vendors bear brings none by itself. For rows without such a
    candidate it only matters whether any single item occurs.
    """
    wanted = rows.select(*_ITEMS).distinct()
    known = history.filter(F.col("VENDOR_ID").isNotNull()).select("VENDOR_ID", *_items(F.col("VENDOR_ID"))).distinct()
    key = F.struct(*_ITEMS)
    pairs, singles = list(combinations(_ITEMS, 2)), [(c,) for c in _ITEMS]
    ours = wanted.select(key.alias("_key"), F.explode(_shared(pairs)).alias("_pair"))
    theirs = known.select("VENDOR_ID", key.alias("_other"), F.explode(_shared(pairs)).alias("_pair"))
    agreeing = reduce(add, [F.coalesce((F.col(f"_key.{c}") == F.col(f"_other.{c}")).cast("int"), F.lit(0)) for c in _ITEMS])
    vendors = ours.join(theirs, "_pair").groupBy("_key", "VENDOR_ID").agg(F.max(agreeing).alias("_n"))
    best = vendors.groupBy("_key").agg(F.max(F.struct("_n", "VENDOR_ID")).alias("_best"), *[F.count_if(F.col("_n") == n).alias(f"_with_{n}") for n in (2, 3, 4)])
    rivals = F.when(F.col("_best._n") == 4, F.col("_with_4")).when(F.col("_best._n") == 3, F.col("_with_3")).otherwise(F.col("_with_2"))
    best = best.select("_key", F.when(rivals == 1, F.col("_best.VENDOR_ID")).alias("found_vendor_id"), F.col("_best._n").alias("_most"))

    values = known.select(F.explode(_shared(singles)).alias("_item")).distinct()
    seen = wanted.select(key.alias("_key"), F.explode(_shared(singles)).alias("_item")).join(values, "_item", "left_semi").select("_key").distinct()
    found = best.join(seen, "_key", "full_outer").select("_key", "found_vendor_id", F.coalesce("_most", F.lit(1)).alias("evidence"))
    return rows.withColumn("_key", key).join(found, "_key", "left").drop("_key").na.fill(0, ["evidence"])


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row without a usable vendor id: ``origin, file_name, line_no`` and the raw columns."""
    places = lambda origin, file, line: [F.lit(origin).alias("origin"), F.col(file).alias("file_name"), F.col(line).alias("line_no"), *RAW_COLUMNS]
    snapshot = tables.vendor_master_raw(spark, folder).select(*places("snapshot", "src_file", "src_line"))
    loaded = tables.vendor_feed_raw(spark, folder).select(*places("loaded", "feed_file", "src_line"))
    landed = parse_csv_lines(spark, folder).select(*places("landed", "file_name", "line_no"))
    unusable = read_int("vendor_id").isNull()
    return snapshot.filter(unusable).unionByName(loaded.filter(unusable).distinct()).unionByName(landed.filter(unusable))


def recover_rejected_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Find the vendor behind each row that was rejected for its vendor id, so that the row can be loaded after all.

    A vendor is found if one of its versions agrees in two of name, e-mail, phone and the number inside
    the damaged id, and no other vendor agrees in as many. Recovered rows are stored cleansed, under
    the id found, and the rest apart.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = rejected_rows(spark, folder).withColumn("_raw_id", F.col("vendor_id"))
    rows = cleanse_rows(raw, ["origin", "file_name", "line_no", "_raw_id"]).drop("VENDOR_ID")
    number = F.regexp_replace(F.regexp_replace(F.trim("_raw_id"), "^V-", ""), r"\.0\z", "")
    warehouse.write("rejected_rows", find_vendors(rows.select("*", *_items(read_int(number))), tables.vendor_history(spark, folder)).drop(*_ITEMS))
    judged = warehouse.read("rejected_rows")
    places = ["origin", "file_name", "line_no"]
    recovered = judged.filter(F.col("found_vendor_id").isNotNull()).withColumnRenamed("found_vendor_id", "VENDOR_ID")
    warehouse.write("recovered_rows", recovered.select(*places, *VENDOR_COLUMNS))
    warehouse.write("rows_without_vendor", judged.filter(F.col("found_vendor_id").isNull()).drop("found_vendor_id"))
    return judged.select(*places, F.col("_raw_id").alias("vendor_id"), "found_vendor_id", "evidence")
