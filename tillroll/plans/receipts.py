"""Receipt jobs: parsing, pricing, packing, encoding, validation, upserts."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import receipts as R
from tillroll.sources import fs
from tillroll.sources.tables import read_table, require_columns, write_csv, write_parquet

RECEIPTS = "receipts"
LINES = "receipt_lines"
LINE_COLUMNS = ["receiptId", "itemIndex", "productName", "quantity", "unitPrice"]


def _lines(spark: SparkSession, data_dir: str, by: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, LINES, by=by)
    require_columns(lines, LINE_COLUMNS, LINES)
    return lines


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide receipts split into one row per purchased product."""
    return R.invoice_lines(read_table(spark, data_dir, RECEIPTS))


def flatten_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide receipts as cleaned lines in the standard layout."""
    return R.flatten_receipts(read_table(spark, data_dir, RECEIPTS))


def write_receipt_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the flattened receipts as the Parquet table ``receipt_lines`` of ``out_dir``."""
    path = f"{out_dir}/receipt_lines.parquet"
    flatten_receipts(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal, VAT, total, final, cash and change of every receipt from its lines."""
    return R.receipt_totals(_lines(spark, data_dir, by="receiptId"))


def receipts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines priced and packed into the wide receipt layout."""
    return R.pack_receipts(_lines(spark, data_dir, by="receiptId"))


def write_wide_receipts(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the packed wide receipts as a headered CSV."""
    wide = receipts_from_lines(spark, data_dir)
    write_csv(wide, out_path)
    return wide


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform and brand labels of the lines numbered from 0 in code-point order."""
    return R.line_dictionaries(_lines(spark, data_dir))


def write_dictionaries(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one dictionary table per field (``platform``, ``brand``)."""
    dictionaries = label_dictionary(spark, data_dir).persist()
    for field, id_name in (("platform", "platform_id"), ("brand", "brand_id")):
        write_csv(dictionaries.where(F.col("field") == field)
                  .select(F.col("label").alias(field), F.col("id").alias(id_name)).orderBy(id_name),
                  os.path.join(out_dir, f"{field}_dictionary"))
    return dictionaries


def encoded_receipt_lines(spark: SparkSession, data_dir: str, dictionaries: DataFrame | None = None) -> DataFrame:
    """Every line with platform and brand replaced by dense dictionary ids."""
    lines = _lines(spark, data_dir)
    dicts = (dictionaries if dictionaries is not None else R.line_dictionaries(lines)).persist()
    sizes = {r["field"]: r["n"] for r in dicts.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = lines
    for field in ("platform", "brand"):
        d = dicts.where(F.col("field") == field)
        out = R.encode_labels(out, field, d, sizes.get(field, 0), f"{field}_id", f"{field}_text")
    return out.select(
        "receiptId", "itemIndex", "productName", F.col("platform_id").alias("platform"),
        F.col("brand_id").alias("brand"), "platform_id", "brand_id", "platform_text", "brand_text",
        "quantity", "unitPrice", "lineAmount", "finalAmount")


def write_encoded_lines(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write both dictionaries and the encoded line table."""
    dictionaries = write_dictionaries(spark, data_dir, out_dir)
    encoded = encoded_receipt_lines(spark, data_dir, dictionaries)
    write_parquet(encoded, os.path.join(out_dir, "receipt_lines_encoded"))
    return encoded


def receipt_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide receipt row with its validity and sorted reason codes."""
    checked = R.quarantine_reasons(read_table(spark, data_dir, RECEIPTS))
    return checked.select("receiptId", "ingestTime", "valid", "reasons")


def split_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write valid rows to ``clean`` and invalid rows with reasons to ``quarantine``."""
    checked = R.quarantine_reasons(read_table(spark, data_dir, RECEIPTS)).persist()
    clean_path, bad_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")
    write_parquet(checked.where("valid").drop("valid", "reasons"), clean_path)
    write_parquet(checked.where(~F.col("valid")).drop("valid"), bad_path)
    checked.unpersist()
    return clean_path, bad_path


UPSERT_COLUMNS = ["receiptId", "platform", "receiptDateTime", "itemCount", "productNames", "finalAmount",
                  "ingestTime"]


def receipt_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current receipts table: per id, the latest arrival wins."""
    return R.latest_per_receipt(read_table(spark, data_dir, RECEIPTS)).select(*UPSERT_COLUMNS)


#: Buckets that the current receipts are stored in, by the hash of their id.
BUCKETS = 256


def _bucket_folders(spark: SparkSession, target_dir: str) -> dict[str, str]:
    """For each bucket of the current version, the folder that holds it."""
    version = (fs.read_text(spark, os.path.join(target_dir, "_CURRENT")) or "").strip()
    return json.loads(fs.read_text(spark, os.path.join(target_dir, version, "_BUCKETS"))) if version else {}


def current_receipts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The table that ``upsert_receipts`` keeps at ``target_dir``."""
    return spark.read.parquet(*[os.path.join(target_dir, folder) for folder in _bucket_folders(spark, target_dir).values()])


def upsert_receipts(spark: SparkSession, batch: DataFrame, target_dir: str) -> DataFrame:
    """Merge a batch of receipts into the table at ``target_dir``.

    Receipts are stored in buckets by id. Only buckets that the batch has ids
    of are read, merged (the latest row per id stays) and written to a fresh
    version folder; the version lists where each bucket is, so the files of
    all others stay as they are. Only then is the ``_CURRENT`` marker switched
    to it. A run that stops before the switch leaves the current version
    untouched, and because the merge is idempotent, rerunning the same batch
    gives the same table. Folder and marker go through Hadoop's FileSystem, so
    the table may live on HDFS or an object store.
    """
    bucket = F.pmod(F.xxhash64("receiptId"), F.lit(BUCKETS))
    batch = batch.where(F.col("receiptId").isNotNull())
    folders = _bucket_folders(spark, target_dir)
    touched = [str(r[0]) for r in batch.select(bucket).distinct().collect()]
    if not touched:
        return current_receipts(spark, target_dir) if folders else batch
    merged, known = batch, [os.path.join(target_dir, folders[b]) for b in touched if b in folders]
    if known:
        current = spark.read.parquet(*known)
        merged = current.unionByName(batch.select(*current.columns))
    versions = [d for d in fs.child_names(spark, target_dir) if d.startswith("v")]
    version = f"v{1 + max([int(d[1:]) for d in versions if d[1:].isdigit()] or [0]):06d}"
    reduced = R.latest_per_receipt(merged).withColumn("bucket", bucket).hint("rebalance", "bucket")
    write_parquet(reduced, os.path.join(target_dir, version), partition_by=["bucket"])
    folders |= {b: f"{version}/bucket={b}" for b in touched}
    fs.write_text_replacing(spark, os.path.join(target_dir, version, "_BUCKETS"), json.dumps(folders))
    fs.write_text_replacing(spark, os.path.join(target_dir, "_CURRENT"), version)
    return current_receipts(spark, target_dir)


VERSION_COLUMNS = ["receiptId", "valid_from", "valid_to", "amount_change"]


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current receipts table as of every arrival day, as versions with the days they stood."""
    receipts = read_table(spark, data_dir, RECEIPTS)
    return R.receipt_versions(receipts).select(*VERSION_COLUMNS, *[c for c in receipts.columns if c != "receiptId"])


def append_history(batch: DataFrame, history_dir: str) -> None:
    """Add the receipts of one or more arrival days to the version table at ``history_dir``.

    Days must come in order and whole. The table has one folder per day, holding the versions that began then and which
    version each replaced, so a new day changes no file of earlier ones. Of these, only ids, days and amounts
    are read. A day that is added again replaces its own folder and nothing else.
    """
    spark = batch.sparkSession
    new = R.receipt_versions(batch).drop("valid_to").persist()
    try:
        first_day = new.agg(F.min("valid_from")).first()[0]
        if first_day is None:
            return
        if fs.exists(spark, history_dir):
            known = (spark.read.parquet(history_dir).where(F.col("valid_from") < F.lit(first_day))
                     .select("receiptId", F.struct("valid_from", "finalAmount").alias("_before"))
                     .join(new.select("receiptId"), "receiptId", "left_semi").groupBy("receiptId").agg(F.max("_before").alias("_before")))
            joined = new.join(known, "receiptId", "left")
            first = F.col("replaced_from").isNull()
            new_rows = joined.withColumns({
                "amount_change": F.when(first, F.col("finalAmount") - F.col("_before.finalAmount")).otherwise(F.col("amount_change")),
                "replaced_from": F.coalesce("replaced_from", "_before.valid_from")}).drop("_before")
        else:
            new_rows = new
        # A small day is one file and a large one is split over several tasks.
        (new_rows.hint("rebalance", "valid_from").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("valid_from").parquet(history_dir))
    finally:
        new.unpersist()


def history_table(spark: SparkSession, history_dir: str) -> DataFrame:
    """All stored versions, as ``upsert_history`` returns them."""
    stored = spark.read.parquet(history_dir)
    ends = stored.where("replaced_from IS NOT NULL").select("receiptId", F.col("replaced_from").alias("valid_from"), F.col("valid_from").alias("valid_to"))
    kept = [c for c in stored.columns if c not in ("receiptId", "valid_from", "replaced_from", "amount_change")]
    return stored.join(ends, ["receiptId", "valid_from"], "left").select(*VERSION_COLUMNS, *kept)


def receipts_as_of(spark: SparkSession, history_dir: str, day: datetime.date) -> DataFrame:
    """The receipts table as it stood at the end of ``day``. Folders of later days are not read."""
    stored = spark.read.parquet(history_dir).where(F.col("valid_from") <= F.lit(day))
    replaced = stored.where("replaced_from IS NOT NULL").select("receiptId", F.col("replaced_from").alias("valid_from"))
    return stored.join(replaced, ["receiptId", "valid_from"], "left_anti").drop("valid_from", "replaced_from", "amount_change")


def write_upsert_history(spark: SparkSession, data_dir: str, history_dir: str) -> DataFrame:
    """Write the version table of all receipts, or add the days that have arrived since."""
    receipts = read_table(spark, data_dir, RECEIPTS)
    if fs.exists(spark, history_dir):
        last = spark.read.parquet(history_dir).agg(F.max("valid_from")).first()[0]
        # The last day may have been stored before all of it had arrived, so it is written again.
        receipts = receipts.where(F.to_date("ingestTime") >= F.lit(last)) if last else receipts
    append_history(receipts, history_dir)
    return history_table(spark, history_dir)


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose stored totals disagree with totals recomputed from their lines."""
    lines = _lines(spark, data_dir, by="receiptId")
    require_columns(lines, ["subtotalAmount", "vatAmount", "totalAmount", "finalAmount", "vatRate"], LINES)
    return R.reconcile(lines)


def write_reconciliation_exceptions(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write mismatching receipts to an exceptions table."""
    exceptions = receipt_reconciliation(spark, data_dir)
    write_parquet(exceptions, out_path)
    return exceptions


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# receipt jobs return; the tests compare the Spark jobs with it.
def _ref_sql():
    from tillroll.plans.sql_fragments import day_first, key, label, parse_float, py_trim

    name_key = key("name")
    invoice_lines_sql = f"""
WITH r AS (
  SELECT receiptId, coalesce(platform, 'unknown') AS platform, receiptDateTime,
         string_split(productNames, '|') AS n, string_split(quantities, '|') AS q,
         string_split(unitPrices, '|') AS p, string_split(lineAmounts, '|') AS a
  FROM receipts WHERE productNames IS NOT NULL),
e AS (SELECT receiptId, platform, receiptDateTime, q, p, a, unnest(n) AS name,
             unnest(range(1, len(n) + 1)) AS pos FROM r)
SELECT receiptId AS receipt_id, CAST(pos AS INTEGER) AS position, {py_trim('name')} AS product_name,
       {name_key} AS product_key,
       {parse_float(py_trim('q[pos]'), '1.0')} AS quantity,
       {parse_float(py_trim('p[pos]'), '0.0')} AS unit_price,
       {parse_float(py_trim('a[pos]'), '0.0')} AS line_amount,
       platform, receiptDateTime AS receipt_datetime
FROM e WHERE {name_key} <> '' AND NOT contains({name_key}, 'san pham bo sung')
"""
    distinct_lines = "d AS (SELECT DISTINCT ON (receiptId, itemIndex) * FROM receipt_lines)"
    amount = "CAST(round_even(CAST(quantity * unitPrice AS DOUBLE), 0) AS BIGINT)"
    receipt_totals_sql = f"""
WITH {distinct_lines},
per AS (SELECT receiptId, count(*) AS line_count, CAST(sum({amount}) AS BIGINT) AS subtotal,
               arg_min(vatRate, itemIndex) AS vat_rate FROM d GROUP BY receiptId),
v AS (SELECT *, CAST(round_even(subtotal * vat_rate, 0) AS BIGINT) AS vat_amount FROM per),
f AS (SELECT *, subtotal + vat_amount AS total,
             CAST(round_even(CAST(subtotal + vat_amount AS DOUBLE) / 500, 0) AS BIGINT) * 500 AS final_amount FROM v)
SELECT receiptId, line_count, subtotal, vat_rate, vat_amount, total, final_amount,
       CAST(ceil(CAST(final_amount AS DOUBLE) / 1000) AS BIGINT) * 1000 AS cash_given,
       CAST(ceil(CAST(final_amount AS DOUBLE) / 1000) AS BIGINT) * 1000 - final_amount AS change
FROM f
"""
    receipts_from_lines_sql = f"""
WITH {distinct_lines},
l AS (SELECT *, {amount} AS amt, coalesce(brand, '') AS b FROM d),
per AS (
  SELECT receiptId, arg_min_null(platform, itemIndex) AS platform,
         arg_min_null(receiptDateTime, itemIndex) AS receiptDateTime, count(*) AS itemCount,
         string_agg(productName, ' | ' ORDER BY itemIndex) AS productNames,
         string_agg(b, ' | ' ORDER BY itemIndex) AS brands,
         string_agg(CAST(quantity AS VARCHAR), ' | ' ORDER BY itemIndex) AS quantities,
         string_agg(CAST(unitPrice AS VARCHAR), ' | ' ORDER BY itemIndex) AS unitPrices,
         string_agg(CAST(amt AS VARCHAR), ' | ' ORDER BY itemIndex) AS lineAmounts,
         string_agg(productName, ', ' ORDER BY itemIndex) AS transactionItems,
         string_agg(CASE WHEN b <> '' THEN b END, ', ' ORDER BY itemIndex) AS transactionBrands,
         CAST(sum(amt) AS BIGINT) AS subtotalAmount, arg_min_null(vatRate, itemIndex) AS vatRate
  FROM l GROUP BY receiptId),
v AS (SELECT *, CAST(round_even(subtotalAmount * vatRate, 0) AS BIGINT) AS vatAmount FROM per),
f AS (SELECT *, subtotalAmount + vatAmount AS totalAmount,
             CAST(round_even(CAST(subtotalAmount + vatAmount AS DOUBLE) / 500, 0) AS BIGINT) * 500 AS finalAmount
      FROM v)
SELECT receiptId, platform, receiptDateTime, itemCount, productNames, brands, quantities, unitPrices, lineAmounts,
       transactionItems, coalesce(transactionBrands, '') AS transactionBrands, subtotalAmount, vatRate, vatAmount,
       totalAmount, finalAmount, CAST(ceil(CAST(finalAmount AS DOUBLE) / 1000) AS BIGINT) * 1000 AS cashGiven,
       CAST(ceil(CAST(finalAmount AS DOUBLE) / 1000) AS BIGINT) * 1000 - finalAmount AS changeReturned
FROM f
"""
    dictionary_cte = f"""
labels AS (SELECT DISTINCT 'platform' AS field, {label('platform')} AS label FROM receipt_lines
           UNION SELECT DISTINCT 'brand', {label('brand')} FROM receipt_lines),
dict AS (SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY label) - 1 AS id FROM labels)"""
    label_dictionary_sql = f"WITH {dictionary_cte}\nSELECT field, label, id FROM dict\n"
    encoded_lines_sql = f"""
WITH {dictionary_cte},
l AS (SELECT *, {label('platform')} AS platform_text, {label('brand')} AS brand_text FROM receipt_lines),
unk AS (SELECT field, max(id) AS id FROM dict WHERE label = 'unknown' GROUP BY field)
SELECT l.receiptId, l.itemIndex, l.productName,
       coalesce(p.id, (SELECT id FROM unk WHERE field = 'platform'), 0) AS platform,
       coalesce(b.id, (SELECT id FROM unk WHERE field = 'brand'), 0) AS brand,
       coalesce(p.id, (SELECT id FROM unk WHERE field = 'platform'), 0) AS platform_id,
       coalesce(b.id, (SELECT id FROM unk WHERE field = 'brand'), 0) AS brand_id,
       l.platform_text, l.brand_text, l.quantity, l.unitPrice, l.lineAmount, l.finalAmount
FROM l LEFT JOIN dict p ON p.field = 'platform' AND p.label = l.platform_text
       LEFT JOIN dict b ON b.field = 'brand' AND b.label = l.brand_text
"""
    def size(c):
        return f"coalesce(len(string_split({c}, '|')), 0)"
    element_ok = (f"regexp_full_match({py_trim('x')}, '[0-9]+') AND "
                  f"coalesce(TRY_CAST({py_trim('x')} AS BIGINT) >= 1, false)")
    quarantine_sql = f"""
WITH c AS (
  SELECT receiptId, ingestTime, list_sort(list_filter([
    CASE WHEN receiptId IS NULL OR {py_trim('receiptId')} = '' THEN 'missing_id' END,
    CASE WHEN {day_first('receiptDateTime')} IS NULL THEN 'bad_datetime' END,
    CASE WHEN productNames IS NULL
              OR len(list_filter(string_split(productNames, '|'), lambda x: {py_trim('x')} <> '')) = 0
         THEN 'no_items' END,
    CASE WHEN greatest({size('productNames')}, {size('quantities')}, {size('unitPrices')}, {size('lineAmounts')})
              <> least({size('productNames')}, {size('quantities')}, {size('unitPrices')}, {size('lineAmounts')})
         THEN 'ragged_lists' END,
    CASE WHEN len(list_filter(coalesce(string_split(quantities, '|'), []), lambda x: NOT ({element_ok}))) > 0
         THEN 'bad_quantity' END,
    CASE WHEN coalesce(finalAmount IS NULL OR totalAmount <> subtotalAmount + vatAmount
              OR finalAmount <> CAST(round_even(CAST(totalAmount AS DOUBLE) / 500, 0) AS BIGINT) * 500, true)
         THEN 'bad_total' END], lambda x: x IS NOT NULL)) AS reasons
  FROM receipts)
SELECT receiptId, ingestTime, len(reasons) = 0 AS valid, reasons FROM c
"""
    rest = ["platform", "storeName", "website", "storeAddress", "receiptDateTime", "cashierName", "itemCount",
            "productNames", "brands", "quantities", "unitPrices", "lineAmounts", "transactionItems",
            "transactionBrands", "subtotalAmount", "vatRate", "vatAmount", "totalAmount", "cashGiven",
            "changeReturned"]
    tie_break = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    upsert_sql = f"""
SELECT receiptId, platform, receiptDateTime, itemCount, productNames, finalAmount, ingestTime FROM (
  SELECT *, row_number() OVER (PARTITION BY receiptId
                               ORDER BY ingestTime DESC, finalAmount DESC NULLS LAST, {tie_break}) AS rn
  FROM receipts WHERE receiptId IS NOT NULL) WHERE rn = 1
"""
    history_sql = f"""
WITH d AS (SELECT *, CAST(ingestTime AS DATE) AS valid_from FROM receipts WHERE receiptId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY receiptId, CAST(ingestTime AS DATE)
                                      ORDER BY ingestTime DESC, finalAmount DESC NULLS LAST, {tie_break}) = 1)
SELECT receiptId, valid_from, lead(valid_from) OVER w AS valid_to, finalAmount - lag(finalAmount) OVER w AS amount_change,
       * EXCLUDE (receiptId, valid_from) FROM d WINDOW w AS (PARTITION BY receiptId ORDER BY valid_from)
"""
    reconciliation_sql = f"""
WITH t AS ({receipt_totals_sql}),
s AS (SELECT receiptId, arg_min_null(subtotalAmount, itemIndex) AS s_sub, arg_min_null(vatAmount, itemIndex) AS s_vat,
             arg_min_null(totalAmount, itemIndex) AS s_tot, arg_min_null(finalAmount, itemIndex) AS s_fin
      FROM (SELECT DISTINCT ON (receiptId, itemIndex) * FROM receipt_lines) GROUP BY receiptId),
j AS (SELECT t.receiptId, s.s_fin, t.final_amount, list_sort(list_filter([
        CASE WHEN s.s_fin IS NULL OR s.s_fin <> t.final_amount THEN 'finalAmount' END,
        CASE WHEN s.s_sub IS NULL OR s.s_sub <> t.subtotal THEN 'subtotalAmount' END,
        CASE WHEN s.s_tot IS NULL OR s.s_tot <> t.total THEN 'totalAmount' END,
        CASE WHEN s.s_vat IS NULL OR s.s_vat <> t.vat_amount THEN 'vatAmount' END], lambda x: x IS NOT NULL)) AS fields
      FROM t JOIN s USING (receiptId))
SELECT receiptId, s_fin AS stored_final, final_amount, s_fin - final_amount AS diff_final, fields
FROM j WHERE len(fields) > 0
"""
    return {"invoice_lines": invoice_lines_sql, "receipt_totals": receipt_totals_sql,
            "receipts_from_lines": receipts_from_lines_sql, "label_dictionary": label_dictionary_sql,
            "encoded_receipt_lines": encoded_lines_sql, "receipt_quarantine": quarantine_sql,
            "receipt_upsert": upsert_sql, "upsert_history": history_sql, "receipt_reconciliation": reconciliation_sql}


_REF = _ref_sql()
INVOICE_LINES_SQL = _REF["invoice_lines"]
RECEIPT_TOTALS_SQL = _REF["receipt_totals"]
RECEIPTS_FROM_LINES_SQL = _REF["receipts_from_lines"]
LABEL_DICTIONARY_SQL = _REF["label_dictionary"]
ENCODED_RECEIPT_LINES_SQL = _REF["encoded_receipt_lines"]
RECEIPT_QUARANTINE_SQL = _REF["receipt_quarantine"]
RECEIPT_UPSERT_SQL = _REF["receipt_upsert"]
RECEIPT_RECONCILIATION_SQL = _REF["receipt_reconciliation"]
UPSERT_HISTORY_SQL = _REF["upsert_history"]
