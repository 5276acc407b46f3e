"""Turn raw posts into validated geo documents.

A topic message is valid when its payload is a UTF-8 JSON object whose post
time parses, whose place has a box with at least three corners of two
numbers, and whose id, author, text, city, country code and country are set
(empty strings count as set). Every invalid message gets exactly one reason,
the first that applies:

``malformed_json``
    payload null, not UTF-8, not JSON, not an object; or ``user``, ``place``
    or ``bounding_box`` not an object; or the coordinates not nested arrays of
    numbers.
``bad_created_at``
    a post time that is present but not valid.
``bad_bounding_box``
    place, box or coordinates missing, or a first ring under three corners.
``missing:<column>``
    the first missing document column, in document order.

Everything is a Spark SQL expression, so a micro-batch, a backfill and a
merge share one code path and one plan shape: a narrow map with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.config import BASIC_LAT, BASIC_LNG, DOCUMENT_COLUMNS
from geopulse.functions.geometry import box_centre
from geopulse.functions.timeparse import post_time_from_parts, post_time_parts

CORRUPT = "_corrupt_record"

# The fields of a raw post that the indexing jobs read. Other keys are skipped
# by the parser. Strings accept any JSON value and keep its text.
POST_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("full_name", T.StringType()),
                    T.StructField("country_code", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField(
                        "bounding_box",
                        T.StructType(
                            [
                                T.StructField(
                                    "coordinates",
                                    T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                                )
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Document columns checked for presence, with the raw field each comes from.
REQUIRED = (
    ("id", "id_str"),
    ("user_name", "user.screen_name"),
    ("created_at", "created_at"),
    ("text", "text"),
    ("city", "place.full_name"),
    ("country_code", "place.country_code"),
    ("country", "place.country"),
)


def payload_text(value: Column) -> Column:
    """A binary payload as text, with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    The value is produced by a generator over a one-element array. Catalyst
    never pushes a filter on a generator's output below the generator, so a
    later ``filter`` on something derived from ``name`` cannot copy the
    expensive expression (a JSON parse, a regular expression) into the
    filter condition, where it would run again.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def one_object(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as exactly one JSON object, in field ``p``; strict JSON only.

    The parser stops at the end of a first value and ignores the rest, so the
    text is put into an array, where anything after one object shows.
    """
    wrapped = T.StructType([T.StructField("p", T.ArrayType(schema)), T.StructField(CORRUPT, T.StringType())])
    options = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit('{"p":['), text, F.lit("]}")), wrapped, options)


def the_object(parsed: Column) -> Column:
    """The object found by :func:`one_object`; null unless there is exactly one and nothing is corrupt."""
    return F.when(parsed[CORRUPT].isNull() & (F.size(parsed["p"]) == 1), F.get(parsed["p"], 0))


def parse_posts(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``post``: the payload parsed into the fields of a raw post.

    The payload may be BINARY (topic) or STRING (feed). ``post`` is null for an
    empty payload, and when the payload is not one JSON object in strict syntax
    or a field has the wrong shape. Each payload is parsed once.
    """
    col = df[value]
    is_binary = isinstance(df.schema[value].dataType, T.BinaryType)
    text = payload_text(col) if is_binary else col
    utf8_ok = F.is_valid_utf8(col.cast("string")) if is_binary else F.lit(True)
    parsed = computed_once(df, F.when(utf8_ok, one_object(text, POST_SCHEMA)), "_parsed")
    return parsed.withColumn("post", the_object(F.col("_parsed"))).drop("_parsed")


def _coordinates_have_nulls(coords: Column) -> Column:
    return F.coalesce(
        F.exists(
            coords,
            lambda ring: ring.isNull()
            | F.exists(ring, lambda c: c.isNull() | F.exists(c, lambda x: x.isNull())),
        ),
        F.lit(False),
    )


def check_posts(df: DataFrame) -> DataFrame:
    """Add the document columns and ``error`` to rows parsed by :func:`parse_posts`.

    ``error`` is null for a valid post. Document columns are filled from
    whatever parsed, so they are only meaningful where ``error`` is null.
    """
    post = F.col("post")
    coords = post["place"]["bounding_box"]["coordinates"]
    ring = F.get(coords, 0)
    created_raw = post["created_at"]
    df = computed_once(df, post_time_parts(created_raw), "_time_parts")
    df = computed_once(df, post_time_from_parts(F.col("_time_parts")), "_created")
    created = F.col("_created")
    lon, lat = box_centre(coords)

    malformed = post.isNull() | _coordinates_have_nulls(coords)
    bad_time = created_raw.isNotNull() & created.isNull()
    bad_box = (
        post["place"].isNull()
        | post["place"]["bounding_box"].isNull()
        | coords.isNull()
        | ring.isNull()
        | (F.size(ring) < 3)
        | ~F.forall(ring, lambda c: F.size(c) == 2)
    )
    reason = F.when(malformed, F.lit("malformed_json")).when(bad_time, F.lit("bad_created_at")).when(
        bad_box, F.lit("bad_bounding_box")
    )
    for column, field in REQUIRED:
        reason = reason.when(_field(post, field).isNull(), F.lit(f"missing:{column}"))

    result = F.struct(
        post["id_str"].alias("id"),
        post["user"]["screen_name"].alias("user_name"),
        created.alias("created_at"),
        post["text"].alias("text"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        post["place"]["full_name"].alias("city"),
        post["place"]["country_code"].alias("country_code"),
        post["place"]["country"].alias("country"),
        reason.alias("error"),
    )
    keep = [c for c in df.columns if c not in ("_time_parts", "_created")]
    return computed_once(df, result, "_checked").select(*keep, "_checked.*")


def _field(post: Column, path: str) -> Column:
    out = post
    for name in path.split("."):
        out = out[name]
    return out


def check_messages(messages: DataFrame) -> DataFrame:
    """Topic messages with document columns and ``error`` added; ``post`` dropped."""
    return check_posts(parse_posts(messages)).drop("post")


def valid_documents(checked: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The documents of valid messages, with the ordering columns in ``keep``."""
    return checked.filter(F.col("error").isNull()).select(*keep, *DOCUMENT_COLUMNS)


def rejects(checked: DataFrame) -> DataFrame:
    """Invalid messages: ``seq``, the payload as text and the reason."""
    return checked.filter(F.col("error").isNotNull()).select(
        "seq", payload_text(F.col("value")).alias("value"), "error"
    )


def latest_per_key(df: DataFrame, key: str = "id", *order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (``seq`` if not given).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task forwards at most one row per key; a key with
    very many versions never gathers them all in one task.
    """
    w = Window.partitionBy(key).orderBy(*(F.col(c).desc() for c in order or ("seq",)))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def basic_documents(messages: DataFrame, lat: float = BASIC_LAT, lng: float = BASIC_LNG) -> DataFrame:
    """Basic documents: unparsed time and id, text, author, constant coordinates.

    Every message whose payload is a UTF-8 JSON object with an id gives one
    row; nothing else is checked and nothing is deduplicated. The parse reads
    only the four fields the job needs, so a malformed place elsewhere in the
    payload does not drop the message.
    """
    narrow = T.StructType(
        [
            T.StructField("created_at", T.StringType()),
            T.StructField("id_str", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("user", T.StringType()),
        ]
    )
    value = F.col("value")
    is_binary = isinstance(messages.schema["value"].dataType, T.BinaryType)
    text = payload_text(value) if is_binary else value
    utf8_ok = F.is_valid_utf8(value.cast("string")) if is_binary else F.lit(True)
    return (
        computed_once(messages.select("value"), F.when(utf8_ok, one_object(text, narrow)), "_parsed")
        .withColumn("p", the_object(F.col("_parsed")))
        .filter(F.col("p.id_str").isNotNull())
        .select(
            F.col("p.created_at").alias("created_at"),
            F.col("p.id_str").alias("id_str"),
            F.col("p.text").alias("text"),
            F.get_json_object(F.col("p.user"), "$.screen_name").alias("user_name"),
            F.lit(float(lat)).alias("lat"),
            F.lit(float(lng)).alias("lng"),
        )
    )


def geo_documents(checked: DataFrame) -> DataFrame:
    """The nine document columns of checked posts (valid or not)."""
    return checked.select(*DOCUMENT_COLUMNS)


def route_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked messages into documents (with ``seq``) and rejects.

    A failing record never stops a job: it leaves as a reject with its
    payload and reason, and the rest carry on.
    """
    return valid_documents(checked), rejects(checked)


def normalize_created_at(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Replace a post-time string column by its UTC instant and add the ISO text.

    ``<column>_iso`` is ``yyyy-MM-ddTHH:mm:ssZ``; both are null when the text
    is not a valid post time.
    """
    parsed = computed_once(df, post_time_parts(F.col(column)), "_time_parts")
    ts = post_time_from_parts(F.col("_time_parts"))
    out = parsed.withColumn(column, ts).drop("_time_parts")
    return out.withColumn(f"{column}_iso", F.date_format(F.col(column), "yyyy-MM-dd'T'HH:mm:ss'Z'"))


def bbox_centroid(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Add ``longitude`` and ``latitude`` from a place box by the corner rule."""
    lon, lat = box_centre(F.col(coordinates))
    return df.withColumn("longitude", lon).withColumn("latitude", lat)


# Declared types of the document columns.
DOCUMENT_TYPES = {
    "id": "string",
    "user_name": "string",
    "created_at": "timestamp",
    "text": "string",
    "latitude": "double",
    "longitude": "double",
    "city": "string",
    "country_code": "string",
    "country": "string",
}


def validate_documents(df: DataFrame, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Check a document table: every field required, typed and single-valued.

    Unknown columns are an error before any job runs, unless listed in
    ``ignored`` (those are dropped). Each row gets ``error``: the first
    ``missing:<column>`` (null) or ``bad_type:<column>`` (a value that does
    not convert to the declared type, or an array), else null. Values are
    converted to the declared types.
    """
    unknown = [c for c in df.columns if c not in DOCUMENT_TYPES and c not in ignored]
    if unknown:
        raise ValueError(f"unknown document fields: {unknown}")
    missing_cols = [c for c in DOCUMENT_TYPES if c not in df.columns]
    if missing_cols:
        raise ValueError(f"document fields absent from the table: {missing_cols}")
    kept = df.drop(*[c for c in ignored if c in df.columns])
    reason = None
    converted = []
    for name, typ in DOCUMENT_TYPES.items():
        col = F.col(name)
        dtype = kept.schema[name].dataType
        multi = isinstance(dtype, (T.ArrayType, T.MapType, T.StructType))
        value = F.lit(None).cast(typ) if multi else col.try_cast(typ)
        converted.append(value.alias(name))
        bad = F.lit(True) if multi else (col.isNotNull() & value.isNull())
        for cond, text in ((col.isNull(), f"missing:{name}"), (bad, f"bad_type:{name}")):
            reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return kept.select(*converted, reason.alias("error"))
