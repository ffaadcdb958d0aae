"""Flattening decoded feed records into raw-table rows.

Every step is a narrow projection of the landed responses: bodies are
parsed once to Variant, read into explicit struct types, laid out as one
array per response and exploded once. A row's place in that array is its
position in the response (used for ids), so no step sorts or groups rows.

Absent keys take the feeds' defaults; explicit JSON nulls stay null. They,
and values of the wrong kind in required fields, mark the poll as one to
reject before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.sources.landing import array_size, body_records, int_or, is_json_null, text_or, typed, unusable

# Explicit record types. Leaves are Variant so that absent (SQL NULL) and
# JSON null (Variant null) stay apart; unknown keys are ignored.
STATUS_RECORD = "struct<id: variant, name: variant, lineStatuses: variant>"
STATUS_ENTRIES = (
    "array<struct<statusSeverity: variant, statusSeverityDescription: variant, reason: variant, "
    "disruption: variant>>"
)
STATUS_DISRUPTION = "struct<category: variant, description: variant>"
ARRIVAL_RECORD = (
    "struct<vehicleId: variant, lineId: variant, lineName: variant, naptanId: variant, stationName: variant, "
    "platformName: variant, destinationNaptanId: variant, destinationName: variant, timeToStation: variant, "
    "expectedArrival: variant>"
)
DISRUPTION_RECORD = (
    "struct<stationAtcoCode: variant, type: variant, category: variant, description: variant, "
    "additionalInfo: variant, affectedStops: variant>"
)
DISRUPTION_STOPS = "array<struct<atcoCode: variant, commonName: variant>>"


def _joined(lists: Column) -> Column:
    """The elements of an array of arrays, in order; null arrays add nothing."""
    return F.flatten(F.filter(lists, lambda x: x.isNotNull()))


def _explode(responses: DataFrame, kept: list[str], items: Column) -> DataFrame:
    """One row per item with its 0-based ``position``; a response without items keeps one row, with a null position.

    The outer form also keeps Catalyst from deriving a filter on the array's
    size, for which it would parse the body a second time.
    """
    return responses.select(*kept, F.posexplode_outer(items).alias("position", "x"))


# ------------------------------------------------------------------ status

def status_records(responses: DataFrame) -> DataFrame:
    """Each decoded response (column ``v``) with ``recs``, its typed status records and their entries."""
    recs = F.transform(body_records(F.col("v")), lambda r: typed(r, STATUS_RECORD))
    with_entries = F.transform(recs, lambda r: F.struct(
        r.isNull().alias("unreadable"), r["id"].alias("id"), r["name"].alias("name"),
        r["lineStatuses"].alias("lineStatuses"), typed(r["lineStatuses"], STATUS_ENTRIES).alias("entries"),
    ))
    return responses.select("batch_id", "response_no", "fetched_at", with_entries.alias("recs"))


def _unusable_severity(e: Column) -> Column:
    return e.isNull() | unusable(e["statusSeverity"], "int")


def status_record_nulls(rec: Column) -> Column:
    """Nulls in required columns that a status record would write.

    Each entry needs a line id, name and severity; an entry list that is null
    or no list, and a record that is no object, count as one null.
    """
    entries = rec["entries"]
    per_record = unusable(rec["id"], "string").cast("int") + unusable(rec["name"], "string").cast("int")
    return (array_size(entries) * per_record + array_size(F.filter(entries, _unusable_severity))
            + (rec["lineStatuses"].isNotNull() & entries.isNull()).cast("int") + rec["unreadable"].cast("int"))


def status_record_rejects(rec: Column) -> Column:
    """A record that makes its poll invalid: any null above, or a null id or name even without entries."""
    return (status_record_nulls(rec) > 0) | unusable(rec["id"], "string") | unusable(rec["name"], "string")


def status_entries(records: DataFrame) -> DataFrame:
    """One row per status entry with absent-key defaults applied.

    Columns: batch_id, response_no, fetched_at, rejected (the response makes
    its poll invalid), position (in the response), record_no, entry_no,
    line_id, line_name, key_state (of ``statusSeverity``: absent, null or
    value), status_severity, status_severity_description, reason,
    disruption_category, disruption_description. A response without entries
    keeps one row with a null position, so that it can still reject its poll.
    """
    entries = _joined(F.transform("recs", lambda r, i: F.transform(r["entries"], lambda e, j: F.struct(
        i.alias("record_no"), j.alias("entry_no"), r["id"].alias("id"), r["name"].alias("name"), e.alias("e")))))
    checked = records.select("*", F.coalesce(F.exists("recs", status_record_rejects), F.lit(False)).alias("rejected"))
    x = F.col("x")
    severity = x["e"]["statusSeverity"]
    d = typed(x["e"]["disruption"], STATUS_DISRUPTION)
    return _explode(checked, ["batch_id", "response_no", "fetched_at", "rejected"], entries).select(
        "batch_id", "response_no", "fetched_at", "rejected", "position",
        x["record_no"].alias("record_no"), x["entry_no"].alias("entry_no"),
        text_or(x["id"], "").alias("line_id"),
        text_or(x["name"], "").alias("line_name"),
        F.when(severity.isNull(), "absent").when(is_json_null(severity), "null").otherwise("value").alias("key_state"),
        int_or(severity, 0).alias("status_severity"),
        text_or(x["e"]["statusSeverityDescription"], None).alias("status_severity_description"),
        text_or(x["e"]["reason"], None).alias("reason"),
        text_or(d["category"], None).alias("disruption_category"),
        text_or(d["description"], None).alias("disruption_description"),
    )


# ---------------------------------------------------------------- arrivals

def arrival_records(responses: DataFrame) -> DataFrame:
    """One row per arrival prediction of each decoded response (column ``v``).

    Adds ``record_no``, ``p`` (typed prediction), ``wait`` (absent counts as
    -1, JSON null stays null), ``kept`` (a wait of 0 or more) and ``position``
    (the 0-based place among the kept predictions of the response; dropped
    ones come after them).
    """
    def laid_out(r: Column, i: Column) -> Column:
        p = typed(r, ARRIVAL_RECORD)
        return F.struct(i.alias("record_no"), p.alias("p"), int_or(p["timeToStation"], -1).alias("wait"))

    def kept(x: Column) -> Column:
        return F.coalesce(x["wait"] >= 0, F.lit(False))

    preds = responses.select("batch_id", "response_no", "fetched_at",
                             F.transform(body_records(F.col("v")), laid_out).alias("preds"))
    ordered = F.concat(F.filter("preds", kept), F.filter("preds", lambda x: ~kept(x)))
    rows = _explode(preds, ["batch_id", "response_no", "fetched_at"], ordered).where("position is not null")
    return rows.select("batch_id", "response_no", "fetched_at", "position", "x.*", kept(F.col("x")).alias("kept"))


def arrival_columns(p: Column) -> list[Column]:
    """Payload fields mapped to raw arrival columns (expected arrival parsed separately)."""
    from railpulse.functions import parse_iso_instant

    return [
        text_or(p["vehicleId"], None).alias("vehicle_id"),
        text_or(p["lineId"], "").alias("line_id"),
        text_or(p["lineName"], None).alias("line_name"),
        text_or(p["naptanId"], "").alias("station_id"),
        text_or(p["stationName"], "").alias("station_name"),
        text_or(p["platformName"], None).alias("platform_name"),
        text_or(p["destinationNaptanId"], None).alias("destination_id"),
        text_or(p["destinationName"], None).alias("destination_name"),
        parse_iso_instant(text_or(p["expectedArrival"], None)).alias("expected_arrival"),
    ]


def arrival_record_rejects() -> Column:
    """A prediction that invalidates its poll: no object, no usable wait, or a kept one with a null required field."""
    p = F.col("p")
    required_null = unusable(p["lineId"], "string") | unusable(p["naptanId"], "string") | unusable(p["stationName"], "string")
    return p.isNull() | unusable(p["timeToStation"], "int") | (F.col("kept") & required_null)


# ------------------------------------------------------------- disruptions

def disruption_rows(responses: DataFrame) -> DataFrame:
    """One row per affected stop of each disruption, or one row from the parent code when there are none.

    ``responses`` are decoded (column ``v``). ``station_id`` is the stop's
    ``atcoCode`` or the parent's ``stationAtcoCode`` ('' when absent, null
    when JSON null); ``fallback_name`` is the stop's ``commonName`` ('Unknown
    Station' when absent) or 'Unknown Station' for parent rows. ``rejected``
    marks what makes the poll invalid: a code or stop name that is null or of
    the wrong kind, a list of stops that is no list, or a record or stop that
    is no object.
    """
    recs = F.transform(body_records(F.col("v")), lambda r: typed(r, DISRUPTION_RECORD))
    typed_stops = F.transform(recs, lambda d: F.struct(
        d.alias("d"), typed(d["affectedStops"], DISRUPTION_STOPS).alias("stops")))
    bodies = responses.select("batch_id", "response_no", "fetched_at", typed_stops.alias("recs"))

    def laid_out(r: Column, i: Column) -> Column:
        def row(stop_no: Column, s: Column) -> Column:
            return F.struct(i.alias("record_no"), stop_no.cast("int").alias("stop_no"), r["d"].alias("d"), s.alias("s"))

        stop_type = DISRUPTION_STOPS.removeprefix("array<").removesuffix(">")
        parent = F.array(row(F.lit(None), F.lit(None).cast(stop_type)))
        return F.when(array_size(r["stops"]) > 0, F.transform(r["stops"], lambda s, j: row(j, s))).otherwise(parent)

    r = _explode(bodies, ["batch_id", "response_no", "fetched_at"], _joined(F.transform("recs", laid_out)))
    r = r.where("position is not null").select("batch_id", "response_no", "fetched_at", "position", "x.*")
    d, s = F.col("d"), F.col("s")
    on_stop = F.col("stop_no").isNotNull()
    code_field = F.when(on_stop, s["atcoCode"]).otherwise(d["stationAtcoCode"])
    no_list = d["affectedStops"].isNotNull() & ~is_json_null(d["affectedStops"]) & typed(d["affectedStops"], "array<variant>").isNull()
    return r.select(
        "batch_id", "response_no", "fetched_at", "position", "record_no", "stop_no",
        text_or(code_field, "").alias("station_id"),
        F.when(on_stop, text_or(s["commonName"], "Unknown Station")).otherwise(F.lit("Unknown Station"))
        .alias("fallback_name"),
        text_or(d["type"], None).alias("disruption_type"),
        text_or(d["category"], None).alias("category"),
        text_or(d["description"], None).alias("description"),
        text_or(d["additionalInfo"], None).alias("additional_info"),
        (d.isNull() | no_list | (on_stop & s.isNull()) | unusable(code_field, "string")
         | (on_stop & unusable(s["commonName"], "string"))).alias("rejected"),
    )


def resolve_names(rows: DataFrame, directory: DataFrame, code: str = "station_id",
                  fallback: str = "fallback_name", out: str = "station_name") -> DataFrame:
    """Directory name for the upper-cased, untrimmed code; else the fallback.

    Spark broadcasts the directory if its size in bytes allows it.
    """
    from railpulse.operators.lookup import lookup_join

    dim = directory.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = lookup_join(rows, dim, F.upper(F.col(code)), "_code")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.col(fallback))).drop("_code", "_name", "_key")
