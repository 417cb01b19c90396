"""From raw feed responses to prices, stations, and prices paired with their stations.

A response body is ``{"stations": [...], "prices": [...]}``. Its ``status`` is the first that applies:

* ``failed``: nothing came back, or the HTTP status is 400 or above;
* ``malformed``: the body is no JSON object, or one of the two members is no array of objects;
* ``empty``: one of the two is absent, null or has no elements;
* ``usable``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, build_hash_index, lookup_positions
from forecourt.functions.json_text import (
    allow_duplicate_json_keys,
    has_null_element,
    is_json_object,
    json_member,
    parse_json_objects,
    json_type,
)
from forecourt.functions.wire import cast_to_field_type, raw_type
from forecourt.operators.columns import with_computed_column
from forecourt.operators.dedup import keep_latest
from forecourt.schemas import (
    DELTA,
    PRICE_FIELDS,
    SNAPSHOT,
    STATION_DETAILS,
    ExtraField,
    Field,
    wire_name,
)

POLL_COLUMNS = ("poll_id", "feed_id", "kind")
PAIR_ORDER = ("pos", "station_pos")
STATION_FIELDS = ("code", *STATION_DETAILS)
NO_STATION = -1


def is_snapshot() -> Column:
    """True for a full snapshot. Every other kind of response is a delta."""
    return F.col("kind") == SNAPSHOT


def is_http_success() -> Column:
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def is_usable() -> Column:
    return F.col("status") == "usable"


def is_lost() -> Column:
    """True if whatever the service had to say did not arrive."""
    return F.col("status").isin("failed", "malformed")


def filter_by_mode(responses: DataFrame, mode: str) -> DataFrame:
    """Keep the responses of mode ``snapshot``, ``delta`` or ``both``."""
    conditions = {SNAPSHOT: is_snapshot(), DELTA: ~is_snapshot(), "both": F.lit(True)}
    if mode not in conditions:
        raise ValueError(
            f"The mode must be one of {', '.join(conditions)}, not {mode!r}."
        )
    return responses.filter(conditions[mode])


def parse_responses(
    responses: DataFrame,
    station_fields: Sequence[Field] | str = STATION_FIELDS,
    price_fields: Sequence[Field] | str = PRICE_FIELDS,
) -> DataFrame:
    """Add ``status``, the raw arrays ``stations`` and ``prices``, and their lengths ``n_stations`` and ``n_prices``.

    The elements hold the given fields, or have the type that a text gives in DDL.
    The arrays of a failed or malformed response are null and their lengths 0.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    arrays, text_fields = [], []
    for section, fields in (("stations", station_fields), ("prices", price_fields)):
        if not isinstance(fields, str):
            members = _get_raw_member_types(fields)
            text_fields += [name for name, kind in members.items() if kind == "STRING"]
            fields = (
                "STRUCT<"
                + ", ".join(f"`{name}` {kind}" for name, kind in members.items())
                + ">"
            )
        arrays.append(f"{section} ARRAY<{fields}>")
    body = F.col("body")
    documents = parse_json_objects(body, ", ".join(arrays), text_fields)
    parsed = with_computed_column(
        responses,
        "_document",
        F.when(is_http_success() & is_json_object(body), F.get(documents, 0)),
    )
    stations = F.col("_document.stations")
    prices = F.col("_document.prices")
    sound = (
        F.col("_document").isNotNull()
        & ~has_null_element(stations)
        & ~has_null_element(prices)
    )
    status = (
        F.when(~is_http_success(), "failed")
        .when(~sound, "malformed")
        .when((F.size(stations) > 0) & (F.size(prices) > 0), "usable")
        .otherwise("empty")
    )
    columns = {
        "status": status,
        "stations": F.when(sound, stations),
        "prices": F.when(sound, prices),
    }
    lengths = {
        f"n_{name}": F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("stations", "prices")
    }
    return parsed.withColumns(columns).withColumns(lengths).drop("_document")


def parse_prices_only(
    responses: DataFrame, price_fields: Sequence[Field] | str = PRICE_FIELDS
) -> DataFrame:
    """Like ``parse_responses``, but stations are only checked and counted, which is cheaper."""
    return parse_responses(responses, (), price_fields)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``n_stations`` and ``n_prices``, without extracting any field."""
    return parse_responses(responses, (), ()).drop("stations", "prices")


def explode_prices(parsed: DataFrame, *keep: str) -> DataFrame:
    """One typed row per price of the parsed responses, with its 0-based position ``pos``."""
    exploded = parsed.select(
        *POLL_COLUMNS, *keep, F.posexplode("prices").alias("pos", "_raw")
    )
    fields = _typed(F.col("_raw"), PRICE_FIELDS)
    return exploded.select(
        "poll_id", F.col("pos").cast("bigint"), "feed_id", "kind", *fields, *keep
    )


def explode_stations(parsed: DataFrame) -> DataFrame:
    """One typed row per station of the parsed responses, with its 0-based position ``station_pos``."""
    exploded = parsed.select(
        *POLL_COLUMNS, F.posexplode("stations").alias("station_pos", "_raw")
    )
    as_sent = (*STATION_DETAILS[:3], "code", *STATION_DETAILS[3:])
    typed = exploded.select("*", *_typed(F.col("_raw"), as_sent))
    location = F.when(
        json_type(F.col("_raw.location")) == "object", F.struct("latitude", "longitude")
    )
    return typed.withColumns(
        {"station_pos": F.col("station_pos").cast("bigint"), "location": location}
    ).drop("_raw")


def get_latest_station_listings(responses: DataFrame) -> DataFrame:
    """Per station code, its last listing in any response that is neither failed nor malformed."""
    listed = explode_stations(parse_responses(responses, price_fields=())).filter(
        F.col("code").isNotNull()
    )
    return keep_latest(
        listed.select(*STATION_FIELDS, "poll_id", "station_pos"),
        ["code"],
        ["poll_id", "station_pos"],
    )


def extract_usable_prices(responses: DataFrame) -> DataFrame:
    """The prices of the usable responses, without station details."""
    return explode_prices(parse_prices_only(responses).filter(is_usable()))


def join_prices_to_stations(
    responses: DataFrame, keep_orphans: bool = False, extras: Sequence[ExtraField] = ()
) -> DataFrame:
    """Pair each price of a usable response with each station of that response that has its code.

    With ``keep_orphans``, a price without a station stays, with null details and ``station_pos`` -1.
    A response is one row, so this takes one parse and no shuffle.
    """
    rows = explode_pairs(
        parse_typed_responses(responses, extras), pair_positions(), extras
    )
    return rows if keep_orphans else rows.filter(F.col("station_pos") != NO_STATION)


def parse_typed_responses(
    responses: DataFrame, extras: Sequence[ExtraField] = ()
) -> DataFrame:
    """Each response's status and array lengths and, if it is usable, its typed ``stations`` and ``prices``."""
    fields = {
        section: [*standard, *(extra for extra in extras if extra.section == section)]
        for section, standard in (
            ("stations", STATION_FIELDS),
            ("prices", PRICE_FIELDS),
        )
    }

    def typed(section: str) -> Column:
        elements = F.transform(
            section, lambda raw: F.struct(*_typed(raw, fields[section]))
        )
        return F.when(is_usable(), elements).alias(section)

    # As the output of a generator, the arrays are computed once, however often their elements are looked up.
    arrays = F.inline(F.array(F.struct(*map(typed, fields))))
    parsed = parse_responses(responses, *fields.values())
    return parsed.select(*POLL_COLUMNS, "status", "n_stations", "n_prices", arrays)


def pair_positions() -> Column:
    """The ``pos`` and ``station_pos`` of each pair in a row of ``typed_responses``, orphans included.

    Each price finds its stations in a hash index of their codes. Array functions copy whatever they return,
    which is why positions stand in for the records until ``pair_rows``.
    """
    stations = F.col("stations")

    def pair_all(index: Column) -> Column:
        def pairs(code: Column, pos: Column) -> Column:
            def pair(partner: Column, otherwise: Column) -> Column:
                return F.struct(
                    pos.alias("pos"),
                    F.coalesce(partner, otherwise).alias("station_pos"),
                )

            # Zipping pads the shorter array with nulls, so a price without partners still gets one pair.
            return F.zip_with(
                lookup_positions(code, stations, "code", index),
                F.lit([NO_STATION]),
                pair,
            )

        return F.flatten(F.transform(F.col("prices.stationcode"), pairs))

    return bind(build_hash_index(stations, "code"), pair_all)


def resolve_pair(pair: Column) -> tuple[Column, Column]:
    """The price and the station, or null, that an element of ``pair_positions`` names."""
    return F.get("prices", pair["pos"]), F.get("stations", pair["station_pos"])


def explode_pairs(
    typed: DataFrame, pairs: Column, extras: Sequence[ExtraField], *labels: str
) -> DataFrame:
    """One flat row per element of ``pairs``, with any ``labels`` that were added to the elements."""

    def whole(pair: Column) -> Column:
        price, station = resolve_pair(pair)
        return F.struct(
            pair.alias("pair"), price.alias("price"), station.alias("station")
        )

    # The outer form keeps the optimizer from pairing again just to filter out the empty arrays.
    rows = typed.select(
        *POLL_COLUMNS, F.inline_outer(F.transform(pairs, whole))
    ).filter(F.col("pair").isNotNull())
    positions = (F.col(name).cast("bigint") for name in PAIR_ORDER)
    fields = (*STATION_FIELDS, *PRICE_FIELDS, *(extra.column for extra in extras))
    flat = rows.select(*POLL_COLUMNS, "pair.*", "price.*", "station.*")
    return flat.select("poll_id", *positions, "feed_id", "kind", *fields, *labels)


def _get_raw_member_types(fields: Sequence[Field]) -> Mapping[str, str]:
    """The members of a station or price in which these fields lie, each with the type to parse it as."""
    paths = ((wire_name(field).partition("."), raw_type(field)) for field in fields)
    return {
        member: "VARIANT" if inner else kind for (member, _, inner), kind in paths
    } or {"_unread": "VARIANT"}


def _typed(raw: Column, fields: Sequence[Field]) -> list[Column]:
    def value(field: Field) -> Column:
        member, _, inner = wire_name(field).partition(".")
        return json_member(raw[member], inner) if inner else raw[member]

    return [cast_to_field_type(value(field), field) for field in fields]
