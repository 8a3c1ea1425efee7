"""Receipt shaping: wide receipts to lines, lines to priced wide receipts,
label dictionaries and encoding, validation, upserts and reconciliation.

Per-receipt work is a grouped aggregation on ``receiptId`` with map-side
partial aggregation, so a receipt id that repeats very often does not pile
its rows into one task before they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import dense_index
from tillroll.functions.text import (PY_WHITESPACE, clean_text, computed, is_filler, item_key, label, parse_day_first,
                                     parse_float, split_list)
from tillroll.sources.tables import require_columns

BROADCAST_ROWS = 2_000_000
LINE_PARSER_COLUMNS = ["receiptId", "productNames", "quantities", "unitPrices", "lineAmounts"]


def py_trim(c: Column) -> Column:
    """Strip leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.regexp_replace(c, f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$", "")


def invoice_lines(receipts: DataFrame) -> DataFrame:
    """One row per named, non-filler product of each wide receipt.

    The four pipe-joined lists are aligned by position; a missing or bad
    quantity is 1.0, a missing or bad price or amount 0.0. A narrow
    transformation of the scan: no shuffle.
    """
    require_columns(receipts, LINE_PARSER_COLUMNS, "receipts")
    platform = F.col("platform") if "platform" in receipts.columns else F.lit(None).cast("string")
    when_col = F.col("receiptDateTime") if "receiptDateTime" in receipts.columns else F.lit(None).cast("string")
    extra = [c for c in ("_row_order",) if c in receipts.columns]
    exploded = receipts.where(F.col("productNames").isNotNull()).select(
        *extra, F.col("receiptId").alias("receipt_id"),
        F.coalesce(platform, F.lit("unknown")).alias("platform"),
        when_col.alias("receipt_datetime"),
        split_list("quantities").alias("_q"), split_list("unitPrices").alias("_p"),
        split_list("lineAmounts").alias("_a"),
        F.posexplode(split_list("productNames")).alias("_i", "_name"))
    idx = F.col("_i") + 1

    def element(arr: str) -> Column:
        return py_trim(F.try_element_at(F.col(arr), idx))

    named = exploded.select("*", computed(item_key(F.col("_name"))).alias("product_key"))
    return named.where((F.col("product_key") != "") & ~is_filler(F.col("product_key"))).select(
        "receipt_id", idx.cast("int").alias("position"), py_trim(F.col("_name")).alias("product_name"),
        "product_key",
        parse_float(element("_q"), 1.0).alias("quantity"),
        parse_float(element("_p"), 0.0).alias("unit_price"),
        parse_float(element("_a"), 0.0).alias("line_amount"),
        "platform", "receipt_datetime", *extra)


HEADER_TOTALS = ["subtotalAmount", "vatRate", "vatAmount", "totalAmount", "finalAmount"]


def flatten_receipts(receipts: DataFrame) -> DataFrame:
    """Wide receipts in the standard line layout, with the header totals on every line.

    Every element of ``productNames`` is a line, blank ones and fillers included. A missing or
    unreadable quantity is 1, a price or amount 0; fractions are cut off. No shuffle.
    """
    require_columns(receipts, [*LINE_PARSER_COLUMNS, "brands", "platform", "receiptDateTime", *HEADER_TOTALS], "receipts")
    lists = {"_b": "brands", "_q": "quantities", "_p": "unitPrices", "_a": "lineAmounts"}
    lines = receipts.select(
        "receiptId", "receiptDateTime", label("platform").alias("platform"), *HEADER_TOTALS,
        *[split_list(c).alias(n) for n, c in lists.items()], F.posexplode(split_list("productNames")).alias("_i", "_name"))

    def element(name: str) -> Column:
        return F.try_element_at(F.col(name), F.col("_i") + 1)

    def whole(name: str, default: int) -> Column:
        return parse_float(py_trim(element(name)), default).cast("long")

    return lines.select(
        "receiptId", "receiptDateTime", "platform", (F.col("_i") + 1).cast("int").alias("itemIndex"),
        clean_text("_name", lower=True, default="san pham").alias("productName"), label(element("_b")).alias("brand"),
        whole("_q", 1).alias("quantity"), whole("_p", 0).alias("unitPrice"), whole("_a", 0).alias("lineAmount"), *HEADER_TOTALS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Receipt lines with re-sent copies removed.

    Copies share ``(receiptId, itemIndex)``, so deduplicating on that key is
    the same as a full-row distinct but hashes two columns instead of all.
    """
    return lines.dropDuplicates(["receiptId", "itemIndex"])


def _round_half_even_long(c: Column) -> Column:
    return F.bround(c.cast("double"), 0).cast("long")


def _totals_from_subtotal(subtotal: Column, rate: Column) -> dict[str, Column]:
    vat = _round_half_even_long(subtotal.cast("double") * rate)
    total = subtotal + vat
    final = _round_half_even_long(total.cast("double") / 500) * 500
    return {"vat_amount": vat, "total": total, "final_amount": final}


def receipt_totals(lines: DataFrame, keep_stored: bool = False) -> DataFrame:
    """Price every receipt from its distinct lines.

    line = round(quantity x unitPrice); subtotal = sum; VAT = round(subtotal
    x rate of the first line); total = subtotal + VAT; final = total rounded
    half-even to 500; cash = final rounded up to 1000; change = cash - final.
    With ``keep_stored`` the stored totals of the first line are kept as
    ``stored`` for reconciliation.
    """
    dl = distinct_lines(lines)
    line_amount = _round_half_even_long(F.col("quantity") * F.col("unitPrice"))
    aggs = [F.count(F.lit(1)).alias("line_count"), F.sum(line_amount).alias("subtotal"),
            F.min_by("vatRate", "itemIndex").alias("vat_rate")]
    if keep_stored:
        aggs.append(F.min_by(F.struct("subtotalAmount", "vatAmount", "totalAmount", "finalAmount"),
                             "itemIndex").alias("stored"))
    per = dl.groupBy("receiptId").agg(*aggs)
    t = _totals_from_subtotal(F.col("subtotal"), F.col("vat_rate"))
    per = per.withColumn("vat_amount", t["vat_amount"])
    per = per.withColumn("total", F.col("subtotal") + F.col("vat_amount"))
    per = per.withColumn("final_amount", _round_half_even_long(F.col("total").cast("double") / 500) * 500)
    per = per.withColumn("cash_given", (F.ceil(F.col("final_amount") / 1000) * 1000).cast("long"))
    per = per.withColumn("change", F.col("cash_given") - F.col("final_amount"))
    cols = ["receiptId", "line_count", "subtotal", "vat_rate", "vat_amount", "total", "final_amount",
            "cash_given", "change"] + (["stored"] if keep_stored else [])
    return per.select(*cols)


def reconcile(lines: DataFrame) -> DataFrame:
    """Receipts whose stored totals (first line) differ from recomputed ones or are null."""
    t = receipt_totals(lines, keep_stored=True)
    checks = [("finalAmount", "final_amount"), ("subtotalAmount", "subtotal"),
              ("totalAmount", "total"), ("vatAmount", "vat_amount")]
    flags = [F.when(F.col(f"stored.{s}").isNull() | (F.col(f"stored.{s}") != F.col(r)), F.lit(s))
             for s, r in checks]
    out = t.withColumn("fields", F.array_sort(F.array_compact(F.array(*flags))))
    return out.where(F.size("fields") > 0).select(
        "receiptId", F.col("stored.finalAmount").alias("stored_final"), "final_amount",
        (F.col("stored.finalAmount") - F.col("final_amount")).alias("diff_final"), "fields")


def pack_receipts(lines: DataFrame) -> DataFrame:
    """Price each receipt and pack it into the wide layout.

    The lists are built from each receipt's lines in ``itemIndex`` order and
    joined with `` | ``; names and non-empty brands are also joined with ``, ``.
    """
    dl = distinct_lines(lines)
    line = F.struct(
        F.col("itemIndex").alias("i"), F.col("productName").alias("name"),
        F.coalesce(F.col("brand"), F.lit("")).alias("brand"), F.col("quantity").alias("q"),
        F.col("unitPrice").alias("p"),
        _round_half_even_long(F.col("quantity") * F.col("unitPrice")).alias("a"))
    per = dl.groupBy("receiptId").agg(
        F.array_sort(F.collect_list(line)).alias("_lines"),
        F.min_by("platform", "itemIndex").alias("platform"),
        F.min_by("receiptDateTime", "itemIndex").alias("receiptDateTime"),
        F.min_by("vatRate", "itemIndex").alias("vatRate"))

    def joined(field: str, sep: str = " | ") -> Column:
        return F.array_join(F.transform("_lines", lambda x: x[field].cast("string")), sep)

    subtotal = F.aggregate("_lines", F.lit(0).cast("long"), lambda acc, x: acc + x["a"])
    per = per.withColumn("subtotalAmount", subtotal)
    t = _totals_from_subtotal(F.col("subtotalAmount"), F.col("vatRate"))
    per = (per.withColumn("vatAmount", t["vat_amount"])
           .withColumn("totalAmount", F.col("subtotalAmount") + F.col("vatAmount"))
           .withColumn("finalAmount", _round_half_even_long(F.col("totalAmount").cast("double") / 500) * 500)
           .withColumn("cashGiven", (F.ceil(F.col("finalAmount") / 1000) * 1000).cast("long"))
           .withColumn("changeReturned", F.col("cashGiven") - F.col("finalAmount")))
    return per.select(
        "receiptId", "platform", "receiptDateTime", F.size("_lines").cast("long").alias("itemCount"),
        joined("name").alias("productNames"), joined("brand").alias("brands"),
        joined("q").alias("quantities"), joined("p").alias("unitPrices"), joined("a").alias("lineAmounts"),
        joined("name", ", ").alias("transactionItems"),
        F.array_join(F.filter(F.transform("_lines", lambda x: x["brand"]), lambda b: b != ""), ", ")
        .alias("transactionBrands"),
        "subtotalAmount", "vatRate", "vatAmount", "totalAmount", "finalAmount", "cashGiven", "changeReturned")


def label_dictionary(values: DataFrame, column: str, field: str | None = None) -> DataFrame:
    """Distinct labels of ``column`` numbered from 0 in code-point order.

    Output ``field, label, id``. Numbering uses range partitioning plus
    per-partition offsets, so no window puts every label in one task.
    """
    labels = values.select(label(F.col(column)).alias("label")).distinct()
    ids = dense_index(labels, [F.col("label")], name="id", start=0)
    return ids.select(F.lit(field or column).alias("field"), "label", "id")


def line_dictionaries(lines: DataFrame) -> DataFrame:
    """The platform and brand dictionaries of a line table, as one table."""
    return label_dictionary(lines, "platform").unionByName(label_dictionary(lines, "brand"))


def encode_labels(df: DataFrame, column: str, dictionary: DataFrame, dict_rows: int,
                  out: str, text_out: str) -> DataFrame:
    """Attach the id of each row's label; unseen labels take the id of
    ``unknown``, or 0 if the dictionary has none. The dictionary is broadcast
    only when its counted size is under the limit."""
    d = dictionary.select(F.col("label").alias(text_out), F.col("id").alias(out))
    unknown = d.where(F.col(text_out) == "unknown").select(F.col(out).alias("_unk"))
    d = F.broadcast(d) if dict_rows <= BROADCAST_ROWS else d
    res = df.withColumn(text_out, label(F.col(column))).join(d, text_out, "left")
    fallback = unknown.agg(F.coalesce(F.max("_unk"), F.lit(0)).cast("long")).scalar()
    return res.withColumn(out, F.coalesce(F.col(out), fallback))


def quarantine_reasons(receipts: DataFrame) -> DataFrame:
    """Each wide receipt row with the sorted list of reasons it is invalid.

    Codes: missing_id, bad_datetime, no_items, ragged_lists, bad_quantity,
    bad_total. ``valid`` is true when there is none. A narrow transformation.
    """
    def parts(c: str) -> Column:
        return F.coalesce(split_list(c), F.array().cast("array<string>"))

    names, qty, prices, amounts = (parts(c) for c in ("productNames", "quantities", "unitPrices", "lineAmounts"))
    rid_blank = F.col("receiptId").isNull() | (py_trim(F.col("receiptId")) == "")
    no_items = F.col("productNames").isNull() | F.forall(names, lambda x: py_trim(x) == "")
    sizes = [F.size(names), F.size(qty), F.size(prices), F.size(amounts)]
    ragged = (F.greatest(*sizes) != F.least(*sizes))
    bad_qty = F.exists(qty, lambda x: ~(py_trim(x).rlike("^[0-9]+$")
                                        & F.coalesce(py_trim(x).try_cast("long") >= 1, F.lit(False))))
    expected_final = F.bround(F.col("totalAmount").cast("double") / 500, 0).cast("long") * 500
    bad_total = (F.col("finalAmount").isNull()
                 | (F.col("totalAmount") != F.col("subtotalAmount") + F.col("vatAmount"))
                 | (F.col("finalAmount") != expected_final))
    codes = [F.when(rid_blank, F.lit("missing_id")),
             F.when(parse_day_first(F.col("receiptDateTime")).isNull(), F.lit("bad_datetime")),
             F.when(no_items, F.lit("no_items")), F.when(ragged, F.lit("ragged_lists")),
             F.when(bad_qty, F.lit("bad_quantity")), F.when(F.coalesce(bad_total, F.lit(True)), F.lit("bad_total"))]
    reasons = F.array_sort(F.array_compact(F.array(*codes)))
    return receipts.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def latest_per_receipt(receipts: DataFrame) -> DataFrame:
    """One row per non-null receiptId: the latest arrival, then the larger final amount.

    Rows still tied are ordered by their remaining columns (larger first,
    nulls last) so the choice is deterministic. ``max_by`` over a struct
    ordering is a partial aggregate, so repeated ids are combined on the map
    side.
    """
    cols = receipts.columns
    rest = [c for c in cols if c not in ("receiptId", "ingestTime", "finalAmount")]
    order = F.struct("ingestTime", "finalAmount", *rest)
    latest = (receipts.where(F.col("receiptId").isNotNull()).groupBy("receiptId")
              .agg(F.max_by(F.struct(*cols), order).alias("_r")))
    return latest.select("_r.*")


def first_per_receipt(receipts: DataFrame) -> DataFrame:
    """One row per non-null receiptId: its earliest arrival.

    Arrivals at the same time are ordered by their remaining columns
    (smaller first, nulls first), so the pick does not depend on the order
    rows are read. ``min`` over a struct is a partial aggregate.
    """
    cols = receipts.columns
    rest = [c for c in cols if c not in ("receiptId", "ingestTime")]
    first = (receipts.where(F.col("receiptId").isNotNull()).groupBy("receiptId")
             .agg(F.min(F.struct("ingestTime", *rest)).alias("_r")))
    return first.select("receiptId", "_r.*").select(*cols)


def receipt_versions(receipts: DataFrame) -> DataFrame:
    """Each version of a receipt that stood at the end of some arrival day.

    Adds to the receipt's columns ``valid_from`` (its arrival day), ``valid_to`` (the day a later version
    replaces it, else null), ``replaced_from`` (``valid_from`` of the version it replaces, else null) and
    ``amount_change`` against that version. What stands after a day is its latest arrival, as in
    ``latest_per_receipt``. An id has one row a day at most before it is put in order, however often it was sent.
    """
    cols = receipts.columns
    rest = [c for c in cols if c not in ("receiptId", "ingestTime", "finalAmount")]
    last = (receipts.where(F.col("receiptId").isNotNull()).groupBy("receiptId", F.to_date("ingestTime").alias("valid_from"))
            .agg(F.max_by(F.struct(*cols), F.struct("ingestTime", "finalAmount", *rest)).alias("_r")))
    days = Window.partitionBy("receiptId").orderBy("valid_from")
    amount = F.col("_r.finalAmount")
    return last.select("_r.*", "valid_from", F.lead("valid_from").over(days).alias("valid_to"), F.lag("valid_from").over(days).alias("replaced_from"),
                       (amount - F.lag(amount).over(days)).alias("amount_change"))
