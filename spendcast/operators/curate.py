"""Curation of raw booking lines.

Raw lines are cleaned (Unicode trimming, null tokens), item names are normalised and
corrected, booking dates are parsed, and each line is joined to every active mapping row of
its item whose standard category is on the allow-list. A line that yields no curated row is
classified with the first reason that applies, so no spend disappears unexplained.

Lookup tables are broadcast when their size is proven small (see ``lookup_join``), so the
booking scan flows through without a shuffle. Above the bound the joins shuffle, and the
bookings of hot item names are salted so that no single item lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast import schemas
from spendcast.functions.dates import date_status, parse_booking_date
from spendcast.functions.joins import bounded_broadcast, lookup_join
from spendcast.functions.text import canonical_id, clean_text, is_numeric_zero, normalise_name

RAW_PREFIX = "raw_"
MAPPING_COLUMNS = ["item_name", "item_name_standard", "category_standard", "category_id_standard"]

# Rejection reasons, in the order in which they are tested.
MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"
UNMAPPED_ITEM = "unmapped_item"
CATEGORY_NOT_ALLOWED = "category_not_allowed"
AMBIGUOUS_MAPPING = "ambiguous_mapping"


def correction_lookup(corrections: DataFrame) -> DataFrame:
    """Normalised ``wrong_name -> right_name`` pairs, one per wrong name."""
    return (corrections
            .select(normalise_name("wrong_name").alias("wrong_name"),
                    normalise_name("right_name").alias("right_name"))
            .where(F.col("wrong_name").isNotNull())
            .groupBy("wrong_name").agg(F.min("right_name").alias("right_name")))


def typed_bookings(bookings: DataFrame, corrections: DataFrame, keep_raw: bool = False
                   ) -> DataFrame:
    """Cleaned booking lines with a parsed ``booking_date`` and its ``date_status``.

    One row per input row. Every text column is trimmed and null-tokened; the item name is
    also lower-cased and corrected once by the correction list. With ``keep_raw`` the
    untouched input columns are carried as ``raw_<name>``.
    """
    date_text = clean_text("booking_date")
    cols = [F.col("entry_id"), date_text.alias("_date_text"), F.col("gross_amount")]
    for name in schemas.BOOKING_TEXT_COLUMNS:
        expr = normalise_name(name) if name == "item_name" else clean_text(name)
        cols.append(expr.alias(name))
    cols.append(F.col("loaded_at"))
    if keep_raw:
        cols += [F.col(c).alias(RAW_PREFIX + c) for c in schemas.RAW_BOOKING_COLUMNS]
    cleaned = bookings.select(*cols)

    lookup = correction_lookup(corrections)
    lookup = bounded_broadcast(lookup, corrections.count())
    joined = cleaned.join(lookup, cleaned["item_name"] == lookup["wrong_name"], "left")
    corrected = F.when(lookup["wrong_name"].isNotNull(), lookup["right_name"]) \
        .otherwise(cleaned["item_name"])
    parsed = parse_booking_date(F.col("_date_text"))
    out = [F.col("entry_id"), parsed.alias("booking_date"),
           date_status(F.col("_date_text"), parsed).alias("date_status"),
           F.col("gross_amount")]
    for name in schemas.BOOKING_TEXT_COLUMNS:
        out.append(corrected.alias(name) if name == "item_name" else cleaned[name])
    out.append(F.col("loaded_at"))
    if keep_raw:
        out += [F.col(RAW_PREFIX + c) for c in schemas.RAW_BOOKING_COLUMNS]
    return joined.select(*out)


def active_item_mapping(mapping: DataFrame) -> DataFrame:
    """Usable mapping rows: flag numerically 0, text normalised, ids canonical, each once."""
    return (mapping
            .where(is_numeric_zero("remove_flag"))
            .select(normalise_name("item_name").alias("item_name"),
                    normalise_name("item_name_standard").alias("item_name_standard"),
                    clean_text("category_standard").alias("category_standard"),
                    canonical_id("category_id_standard").alias("category_id_standard"))
            .distinct())


def allowed_category_ids(categories: DataFrame) -> DataFrame:
    """Trimmed ids of the category allow-list."""
    return (categories.select(clean_text("category_id").alias("category_id"))
            .where(F.col("category_id").isNotNull()).distinct())


def flag_allowed(active: DataFrame, categories: DataFrame) -> DataFrame:
    """Active mapping rows with ``allowed``: their standard category id is on the allow-list."""
    ids = F.broadcast(allowed_category_ids(categories).withColumn("_allowed", F.lit(True)))
    joined = active.join(ids, active["category_id_standard"] == ids["category_id"], "left")
    return joined.select(*[active[c] for c in MAPPING_COLUMNS],
                         F.coalesce(ids["_allowed"], F.lit(False)).alias("allowed"))


def allowed_item_mapping(active: DataFrame, categories: DataFrame) -> DataFrame:
    """Active mapping rows whose standard category is allowed (the allow-list applied
    to the small mapping before it meets the bookings)."""
    ids = F.broadcast(allowed_category_ids(categories))
    return active.join(ids, active["category_id_standard"] == ids["category_id"], "left_semi")


def mapping_name_summary(active: DataFrame, categories: DataFrame) -> DataFrame:
    """Per normalised raw item name: its active rows and how many are allowed."""
    return (flag_allowed(active, categories)
            .groupBy("item_name")
            .agg(F.count(F.lit(1)).alias("n_active"),
                 F.sum(F.col("allowed").cast("long")).alias("n_allowed")))


def classify_bookings(typed_raw: DataFrame, active: DataFrame, categories: DataFrame,
                      mapping_rows: int, strict: bool = False) -> DataFrame:
    """Typed lines (with raw columns) and ``reason``, null for lines that will be curated."""
    summary = mapping_name_summary(active, categories) \
        .withColumnRenamed("item_name", "_map_item_name")
    joined = lookup_join(typed_raw, summary, "item_name", "_map_item_name", "left",
                         mapping_rows)
    reason = (F.when(F.col("date_status") == "missing", F.lit(MISSING_DATE))
              .when(F.col("date_status") == "bad", F.lit(BAD_DATE))
              .when(F.col("n_active").isNull(), F.lit(UNMAPPED_ITEM))
              .when(F.col("n_allowed") == 0, F.lit(CATEGORY_NOT_ALLOWED)))
    if strict:
        reason = reason.when(F.col("n_allowed") >= 2, F.lit(AMBIGUOUS_MAPPING))
    return joined.withColumn("reason", reason).drop("_map_item_name", "n_active", "n_allowed")


def join_mapping(accepted: DataFrame, allowed: DataFrame, mapping_rows: int) -> DataFrame:
    """Each accepted line joined to every allowed mapping row of its item (null matches null)."""
    right = allowed.withColumnRenamed("item_name", "_map_item_name")
    joined = lookup_join(accepted, right, "item_name", "_map_item_name", "inner", mapping_rows)
    return joined.select(*schemas.CURATED_COLUMNS)


def curate(bookings: DataFrame, mapping: DataFrame, categories: DataFrame,
           corrections: DataFrame, strict: bool = False) -> DataFrame:
    """Curated rows: one per booking line and allowed mapping row of its item.

    In ``strict`` mode lines whose item has two or more allowed mapping rows are dropped
    instead of counted once per mapping.
    """
    typed = typed_bookings(bookings, corrections).where(F.col("date_status") == "ok")
    active = active_item_mapping(mapping)
    allowed = allowed_item_mapping(active, categories)
    if strict:
        ambiguous = (allowed.groupBy("item_name").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= 2).select("item_name"))
        ambiguous = ambiguous.withColumnRenamed("item_name", "_amb_item_name")
        typed = lookup_join(typed, ambiguous, "item_name", "_amb_item_name", "left_anti",
                            mapping.count())
    return join_mapping(typed, allowed, mapping.count())


def curate_with_rejects(bookings: DataFrame, mapping: DataFrame, categories: DataFrame,
                        corrections: DataFrame, strict: bool = False) -> DataFrame:
    """Both outcomes of curation in one pass over the bookings.

    Rows with ``reason`` null are curated rows (curated columns filled, raw columns null);
    rows with a reason are rejected lines (raw columns filled). Writing this frame once,
    partitioned by outcome, stores the curated table and its quarantine from a single scan.
    """
    mapping_rows = mapping.count()
    typed_raw = typed_bookings(bookings, corrections, keep_raw=True)
    active = active_item_mapping(mapping)
    classified = classify_bookings(typed_raw, active, categories, mapping_rows, strict)
    allowed = allowed_item_mapping(active, categories)
    right = (allowed.withColumnRenamed("item_name", "_map_item_name")
             .withColumnRenamed("category_id_standard", "_map_id")
             .withColumnRenamed("item_name_standard", "_map_item_std")
             .withColumnRenamed("category_standard", "_map_cat_std"))
    # Only accepted lines meet mapping rows; rejected lines pass through with nulls.
    joined = lookup_join(classified, right, "item_name", "_map_item_name", "left",
                         mapping_rows, extra=F.col("reason").isNull())
    accepted = F.col("reason").isNull()
    cols = []
    for c in schemas.CURATED_COLUMNS:
        source = {"category_standard": "_map_cat_std", "item_name_standard": "_map_item_std",
                  "category_id_standard": "_map_id"}.get(c, c)
        cols.append(F.when(accepted, F.col(source)).alias(c))
    cols += [F.when(~accepted, F.col(RAW_PREFIX + c)).alias(RAW_PREFIX + c)
             for c in schemas.RAW_BOOKING_COLUMNS]
    cols += [F.col("reason"),
             F.when(accepted, F.lit("curated")).otherwise(F.lit("quarantined")).alias("outcome")]
    return joined.select(*cols)


def curated_part(outcomes: DataFrame) -> DataFrame:
    """Curated columns of the accepted rows of ``curate_with_rejects``."""
    return outcomes.where(F.col("outcome") == "curated").select(*schemas.CURATED_COLUMNS)


def quarantine_part(outcomes: DataFrame) -> DataFrame:
    """Raw columns and reason of the rejected rows of ``curate_with_rejects``."""
    return (outcomes.where(F.col("outcome") == "quarantined")
            .select(*[F.col(RAW_PREFIX + c).alias(c) for c in schemas.RAW_BOOKING_COLUMNS],
                    "reason"))


def quarantine(bookings: DataFrame, mapping: DataFrame, categories: DataFrame,
               corrections: DataFrame, strict: bool = False) -> DataFrame:
    """Raw booking lines that curation drops, each with the first reason that applies."""
    typed_raw = typed_bookings(bookings, corrections, keep_raw=True)
    classified = classify_bookings(typed_raw, active_item_mapping(mapping), categories,
                                   mapping.count(), strict)
    return (classified.where(F.col("reason").isNotNull())
            .select(*[F.col(RAW_PREFIX + c).alias(c) for c in schemas.RAW_BOOKING_COLUMNS],
                    "reason"))


def latest_versions(bookings: DataFrame) -> DataFrame:
    """For each ``entry_id`` its row with the greatest ``loaded_at``, raw values untouched.

    Rows equal in entry id and load time are copies, so the choice among them is free.
    ``max_by`` aggregates with a map-side partial step, so exact repeats collapse before
    the shuffle.
    """
    cols = [c for c in bookings.columns if c != "entry_id"]
    latest = (bookings.groupBy("entry_id")
              .agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("_row")))
    return latest.select("entry_id", *[F.col("_row." + c).alias(c) for c in cols])
