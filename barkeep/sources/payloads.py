"""JSON series responses (one landed response per row).

A good body is ``{"meta": {...}, "values": [{"datetime", "open", "high",
"low", "close"}, ...], "status": "ok"}`` with every bar field as text and the
newest bar first. Bodies can also be error objects, empty arrays, HTML or
text cut off mid-way. The body is parsed once with ``from_json``: the
``values`` array is kept as raw element text, and each element is then read
as a string map so that an absent field and a JSON null stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.prices import is_numeric_text
from barkeep.functions.timestamps import ISO_DATETIME
from barkeep.operators.columns import coerce_prices, parse_timestamps
from barkeep.schema import PRICES

ACCEPTED = "accepted"
NO_VALUES = "no_values"
EMPTY = "empty"
UNPARSEABLE = "unparseable"

BAR_FIELDS = ["datetime", "open", "high", "low", "close"]
_BODY_SCHEMA = "body struct<values: array<string>>, _corrupt_record string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``status``, ``n_values`` and ``values`` (raw element text) to each response.

    ``unparseable``: not a complete JSON value (HTML, cut-off text).
    ``no_values``: JSON without a ``values`` array (error objects).
    ``empty``: an empty array. ``accepted``: at least one element.
    """
    # Inside an outer object, text after the body's own end is an error too.
    whole = F.concat(F.lit('{"body":'), F.col("body"), F.lit("}"))
    parsed = F.from_json(whole, _BODY_SCHEMA, _PARSE_OPTIONS)
    values = parsed.getField("body").getField("values")
    corrupt = parsed.getField("_corrupt_record")
    # A body that only fails the object schema ("null", a bare array) is still JSON;
    # get_json_object is evaluated for those rare rows only.
    # An empty or blank body parses to a NULL struct: not JSON at all.
    is_json = (parsed.isNotNull() & corrupt.isNull()) | F.get_json_object(whole, "$").isNotNull()
    # Text that closes the body early (`{...}} more`) leaves the outer object whole, but it is no single value.
    single = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    is_json = F.coalesce(is_json & single, F.lit(False))
    status = (
        F.when(~is_json, F.lit(UNPARSEABLE))
        .when(values.isNull(), F.lit(NO_VALUES))
        .when(F.size(values) > 0, F.lit(ACCEPTED))
        .otherwise(F.lit(EMPTY))
    )
    return (
        payloads.withColumn("_parsed", parsed)
        .withColumn("status", status)
        .withColumn("values", F.when(F.col("status") != UNPARSEABLE, F.col("_parsed").getField("body").getField("values")))
        .withColumn("n_values", F.coalesce(F.size("values"), F.lit(0)).cast("int"))
        .drop("_parsed")
    )


def accept_payloads(payloads: DataFrame) -> DataFrame:
    """Keep only responses whose ``values`` array has at least one element."""
    return parse_bodies(payloads).where(F.col("status") == ACCEPTED)


def _element_fields(values: Column) -> Column:
    """Each raw element as a string map (absent keys stay absent, JSON null stays null)."""
    return F.transform(values, lambda e: F.from_json(e, "map<string,string>"))


def _bad_datetime(m: Column, prefix_mode: bool) -> Column:
    text = m.getItem("datetime")
    not_iso = text.isNotNull() & ~(text.rlike(ISO_DATETIME) & text.try_cast("timestamp_ntz").isNotNull())
    if prefix_mode:
        return ~F.coalesce(F.map_contains_key(m, "datetime"), F.lit(False)) | not_iso
    return F.coalesce(not_iso, F.lit(False))


def _malformed(m: Column) -> Column:
    """Prefix rules: datetime absent or not ISO, or a price absent, null or non-numeric."""
    flag = _bad_datetime(m, prefix_mode=True)
    for p in ("open", "high", "low", "close"):
        text = m.getItem(p)
        flag = flag | text.isNull() | ~is_numeric_text(text)
    return F.coalesce(flag, F.lit(True))


def with_bar_maps(payloads: DataFrame) -> DataFrame:
    """Parse bodies and add ``bars`` (array of string maps) and ``first_bad_pos``.

    ``first_bad_pos`` is the 0-based position of the first malformed bar under
    the prefix rules, or NULL. It is computed on the array inside the row, so
    no shuffle is needed however long a response is.
    """
    parsed = parse_bodies(payloads).withColumn(
        "bars", F.when(F.col("status") == ACCEPTED, _element_fields(F.col("values")))
    )
    idx = F.array_position(F.transform("bars", _malformed), True)
    return parsed.withColumn("first_bad_pos", F.when(idx > 0, (idx - 1).cast("int")))


def _explode(parsed: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """posexplode that keeps the JSON parse evaluated once per response.

    A plain posexplode makes the optimizer infer ``size(array) > 0`` and push
    it below the projections, which would parse every body again. The outer
    variant infers nothing; its placeholder rows (NULL ``pos``) are removed
    after the generator, where no filter can be pushed back.
    """
    return (
        parsed.select(*keep, F.posexplode_outer(column).alias("pos", "m"))
        .where(F.col("pos").isNotNull())
    )


def explode_series_payloads(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per bar of every accepted response, with raw field text.

    ``pos`` is the element's 0-based index (the newest bar first). A field that
    is absent or JSON null gives NULL. A bar sent twice gives two rows.
    """
    keep = keep if keep is not None else ["fetch_seq", "run_id", "ticker"]
    bars = _explode(with_bar_maps(payloads), "bars", keep)
    return bars.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[F.col("m").getItem(f).alias(f) for f in BAR_FIELDS],
    )


def series_bars(
    payloads: DataFrame,
    mode: str | Column,
    keep: list[str] | None = None,
    keep_fraction: bool = True,
) -> DataFrame:
    """Typed bars from accepted responses; a malformed bar affects only its own response.

    ``atomic``: if any bar's datetime is text that is not ISO, the whole
    response is lost; prices that are absent, null, non-numeric or NaN give
    NULL. ``prefix``: a malformed bar (datetime absent or not ISO, or any
    price absent, null or non-numeric) ends its response, keeping the bars
    before it; the text ``NaN`` is a valid missing price and a JSON null
    datetime gives a NULL DateTime. A column that is true for atomic responses
    chooses for each one. The output keeps ``pos`` and the requested response
    columns and adds DateTime and the four prices.
    Both rules are evaluated on the array inside each row, before exploding.
    """
    if isinstance(mode, str) and mode not in ("atomic", "prefix"):
        raise ValueError(f"unknown mode {mode!r}; use 'atomic' or 'prefix'")
    keep = keep if keep is not None else ["fetch_seq", "run_id", "ticker"]
    parsed = with_bar_maps(payloads).withColumn("kept", kept_bars(F.lit(mode == "atomic") if isinstance(mode, str) else mode))
    bars = _explode(parsed, "kept", keep)
    text = bars.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("m").getItem("datetime").alias("DateTime"),
        *[F.col("m").getItem(p.lower()).alias(p) for p in PRICES],
    )
    return coerce_prices(parse_timestamps(text, errors="coerce", keep_fraction=keep_fraction))


def kept_bars(atomic: Column) -> Column:
    """The bars of a parsed response that its rules keep, as an array of string maps."""
    lost = F.exists("bars", lambda m: _bad_datetime(m, prefix_mode=False))
    before_bad = F.when(F.col("first_bad_pos").isNull(), F.col("bars")).otherwise(
        F.slice("bars", F.lit(1), F.col("first_bad_pos"))
    )
    return F.when(atomic, F.when(~lost, F.col("bars"))).otherwise(before_bad)
