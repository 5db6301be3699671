"""Load the member libraries' settings from a table or a JSON file.

Credentials never leave this module: every reader replaces them with a ``has_credentials`` flag,
and error messages never include file contents.
"""

import codecs
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    map_filter,
    map_values,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    try_element_at,
    when,
)

from shelfsync.functions.text import is_null_or_empty, is_full_match
from shelfsync.sources.catalog import Catalog
from shelfsync.storage.paths import Location, SharedPath
from shelfsync.storage.tables import create_small_df

PUBLIC_FIELDS = (
    "tenant_key",
    "tenant_name",
    "file_prefix",
    "remote_dir",
    "add_collection_id",
    "delete_collection_id",
)

# Maps each field to the legacy key used in existing settings files.
LEGACY_KEYS = {
    "tenant_key": "OrganizationID",
    "tenant_name": "OrganizationName",
    "file_prefix": "FilenamePrefix",
    "sftp_username": "SftpUsername",
    "sftp_password": "SftpPassword",
    "remote_dir": "SftpRemoteDirectory",
    "add_collection_id": "CollectionIDOCLCAdd",
    "delete_collection_id": "CollectionIDOCLCDel",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

Settings = DataFrame | Location | None


class SettingsError(ValueError):
    """Raised for invalid settings, such as a file that is not a JSON array of entries."""


def load_settings(catalog: Catalog, settings: Settings = None) -> DataFrame:
    """Load settings from a DataFrame or JSON file, defaulting to the catalog's settings table."""
    if settings is None:
        settings = catalog["library_settings"]
    if isinstance(settings, DataFrame):
        return drop_credentials(settings)
    return read_settings(catalog.spark, settings)


def drop_credentials(settings: DataFrame) -> DataFrame:
    """Select the settings columns used by jobs, replacing credentials with ``has_credentials``."""
    return settings.select("entry_no", *_entry_columns(col))


def parse_settings(
    files: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each ``(file_path, json_text)`` into one row per entry, with the file's ``verdict``.

    An ``empty`` or ``malformed`` file produces a single row with ``entry_no`` 0 and null values.
    Keys are matched against the field name or its alias, ignoring ASCII case.
    """
    json_text = regexp_replace(
        coalesce("json_text", lit("")), r"\A\uFEFF?[ \t\r\n]*", ""
    )
    parsed = files.select("file_path", json_text.alias("text")).select(
        "file_path", _parse_json_objects(col("text")).alias("entries")
    )
    parse_status = (
        when(col("entries").isNull() | exists("entries", isnull), "malformed")
        .when(size("entries") == 0, "empty")
        .otherwise("ok")
    )
    is_ok = col("verdict") == "ok"
    entries = parsed.withColumn("verdict", parse_status).select(
        "file_path",
        "verdict",
        posexplode_outer(when(is_ok, col("entries"))).alias("index", "entry"),
    )

    def get_field(name: str) -> Column:
        key_pattern = f"(?i:{name}|{(aliases or {}).get(name, name)})"
        matches = map_filter("entry", lambda key, _: is_full_match(key, key_pattern))
        return try_element_at(map_values(matches), lit(-1))

    return entries.select(
        "file_path",
        coalesce(col("index") + 1, lit(0)).cast("bigint").alias("entry_no"),
        "verdict",
        *_entry_columns(get_field),
    ).withColumn("has_credentials", when(is_ok, col("has_credentials")))


def check_settings_file(spark: SparkSession, path: Location) -> DataFrame:
    """Parse a UTF-8 or UTF-16 file with ``parse_settings``, accepting current and legacy keys."""
    content = SharedPath(spark, path).read_bytes()
    is_utf16 = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        json_text = content.decode("utf-16" if is_utf16 else "utf-8")
    except UnicodeDecodeError:
        raise SettingsError(f"{path} is neither UTF-8 nor UTF-16") from None
    file_df = create_small_df(
        spark, [(str(path), json_text)], "file_path string, json_text string"
    )
    return parse_settings(file_df, LEGACY_KEYS)


def read_settings(spark: SparkSession, path: Location) -> DataFrame:
    """Read the settings entries from a JSON file. Raises if the file is missing or malformed."""
    entries = check_settings_file(spark, path)
    if entries.select("verdict").first().verdict == "malformed":
        raise SettingsError(f"{path} is not a JSON array of objects")
    return entries.filter(col("verdict") == "ok").drop("file_path", "verdict")


def _entry_columns(get_field: Callable[[str], Column]) -> list[Column]:
    missing_credentials = is_null_or_empty(
        get_field("sftp_username")
    ) | is_null_or_empty(get_field("sftp_password"))
    public_columns = [get_field(name).alias(name) for name in PUBLIC_FIELDS]
    return [*public_columns, (~missing_credentials).alias("has_credentials")]


def _parse_json_objects(json_text: Column) -> Column:
    """Parse a JSON array, single object or empty string into an array of maps; null if invalid.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the
    input is wrapped in a two-element array whose second element is a sentinel holding the input's
    hash. The result is valid only if the sentinel is parsed directly after the input.
    """
    is_array = json_text.startswith("[")
    digest = sha2(json_text, 256)
    wrapped_json = concat(
        lit("["),
        when(is_array, json_text).otherwise(concat(lit("["), json_text, lit("]"))),
        format_string(',[{"digest":"%s"}]]', digest),
    )
    parsed = from_json(wrapped_json, "array<array<map<string, string>>>", _STRICT_JSON)
    objects = get(parsed, 0)
    sentinel = get(get(parsed, 1), 0)
    return when(
        (sentinel["digest"] == digest) & (is_array | (size(objects) <= 1)), objects
    )
