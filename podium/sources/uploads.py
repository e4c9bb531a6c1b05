"""Uploaded CSV files held as text in a table, one row per file.

Files are small, hand-made and inconsistent: comma, tab or semicolon
delimiters, byte-order marks, quoted fields with doubled quotes, missing
headers. Parsing is done with JVM regular expressions on each file's text, so
files parse in parallel across tasks and no row passes through Python:

* records are the runs of text between newlines outside double quotes;
* fields are the runs between delimiters outside double quotes;
* a quoted stretch loses its quotes, and a doubled quote inside it is a quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.numbers import EXACT, clean_number, strip_outer_space

# The patterns take runs of characters without giving any back, so that a field or
# line of any length needs no stack. A double-quoted stretch; an unclosed quote runs to the end of the text.
QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
# A record: quoted stretches (which may hold newlines) or any non-newline text.
RECORD = rf'(?:{QUOTED}|[^"\n]++)++'
# Candidate delimiters in order of preference when counts tie.
DELIMITERS = (",", "\t", ";")
BLANK = r"(?U)^\s*$"


def _field_pattern(delimiter: str) -> str:
    d = {"\t": r"\t"}.get(delimiter, delimiter)
    return rf'(?:^|(?<={d}))(?:{QUOTED}|[^"{d}]++)*+'


def unquote(field: Column) -> Column:
    """Field text with quoted stretches unwrapped and doubled quotes made single."""
    parts = F.regexp_extract_all(field, F.lit(rf'{QUOTED}|[^"]+'), 0)

    def unwrap_part(part: Column) -> Column:
        inner = F.substring(part, 2, 1 << 30)
        closed = inner.rlike(r'^(?:[^"]++|"")*+"\z')
        body = F.when(closed, F.substring(inner, F.lit(1), F.length(inner) - 1)).otherwise(inner)
        return F.when(part.startswith('"'), F.replace(body, F.lit('""'), F.lit('"'))).otherwise(part)

    return F.array_join(F.transform(parts, unwrap_part), "")


def _ends_inside_quotes(record: Column) -> Column:
    # Every quote either toggles the quoted state or pairs with the next one, so a
    # record ends inside an open quote exactly when it holds an odd number of them.
    quotes = F.length(record) - F.length(F.replace(record, F.lit('"'), F.lit("")))
    return quotes % 2 == 1


def _extract_fields(record: Column, delimiter: str) -> Column:
    fields = F.regexp_extract_all(record, F.lit(_field_pattern(delimiter)), 0)
    # An open quote runs to the end of the record; a delimiter it swallowed last
    # must not start one more, empty field.
    spurious = _ends_inside_quotes(record) & record.endswith(delimiter)
    return F.when(spurious, F.slice(fields, 1, F.size(fields) - 1)).otherwise(fields)


def split_fields(record: Column, delimiter: Column | str) -> Column:
    """The unquoted fields of one record, split at delimiters outside quotes."""
    if isinstance(delimiter, str):
        raw = _extract_fields(record, delimiter)
    else:
        raw = F.when(delimiter == ",", _extract_fields(record, ","))
        for d in DELIMITERS[1:]:
            raw = raw.when(delimiter == d, _extract_fields(record, d))
    return F.transform(raw, unquote)


def split_records(text: Column) -> Column:
    """Non-blank records in file order; newlines inside quotes stay in their record."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD), 0), lambda r: ~r.rlike(BLANK))


def detect_delimiter(text: Column) -> Column:
    """The most frequent of comma, tab and semicolon outside quotes in the first line.

    Ties prefer comma, then tab, then semicolon.
    """
    first = F.regexp_extract(text, r"^([^\n]*)", 1)
    outside = F.regexp_replace(first, QUOTED, "")

    def count(ch: str) -> Column:
        return F.length(outside) - F.length(F.replace(outside, F.lit(ch), F.lit("")))

    c, t, s = count(","), count("\t"), count(";")
    return F.when((c >= t) & (c >= s), ",").when(t >= s, "\t").otherwise(";")


def normalized_content(content: Column) -> Column:
    """Text with carriage returns removed and outer white space (byte-order mark included) trimmed."""
    text = F.replace(content, F.lit("\r"), F.lit(""))
    return F.regexp_replace(text, r"(?U)^[\s\x{FEFF}]++|(?<![\s\x{FEFF}])[\s\x{FEFF}]++$", "")


def read_delimited(uploads: DataFrame) -> DataFrame:
    """One row per field of every file: path, delimiter, row_no, col_no, value."""
    files = uploads.select("path", normalized_content(F.col("content")).alias("text"))
    files = files.select(
        "path", detect_delimiter(F.col("text")).alias("delimiter"), split_records(F.col("text")).alias("records")
    )
    records = files.select("path", "delimiter", F.posexplode("records").alias("r0", "record"))
    fields = records.select(
        "path", "delimiter", (F.col("r0") + 1).cast("int").alias("row_no"),
        F.posexplode(split_fields(F.col("record"), F.col("delimiter"))).alias("c0", "value"),
    )
    return fields.select("path", "delimiter", "row_no", (F.col("c0") + 1).cast("int").alias("col_no"), "value")


def parsed_files(uploads: DataFrame) -> DataFrame:
    """One row per file with its delimiter and its records as arrays of fields."""
    files = uploads.select("file_id", "path", "modified_at", normalized_content(F.col("content")).alias("text"))
    files = files.withColumn("delimiter", detect_delimiter(F.col("text")))
    return files.withColumn(
        "rows", F.transform(split_records(F.col("text")), lambda r: split_fields(r, F.col("delimiter")))
    )


# Header names that hold the id in a ban list, compared without case, quotes or padding.
ID_HEADER_ALIASES = ("userid", "user_id", "user id")


def read_id_list(uploads: DataFrame) -> DataFrame:
    """Distinct (path, user_id) pairs from comma-separated ban-list files.

    A leading byte-order mark is dropped and an empty file gives no ids. If the
    first line is blank, the first field of every row is an id. Otherwise row one
    is a header: the id column is the first header matching an alias, else column
    one, and row one is skipped either way. Ids lose outer white space; blank or
    missing fields give nothing.
    """
    text = F.replace(F.regexp_replace(F.col("content"), r"^\x{FEFF}", ""), F.lit("\r"), F.lit(""))
    files = uploads.select("path", text.alias("text")).select(
        "path",
        F.col("text").rlike(r"(?U)\A[\s&&[^\n]]*\n").alias("blank_first"),
        F.transform(split_records(F.col("text")), lambda r: split_fields(r, ",")).alias("rows"),
    )
    header = F.transform(
        F.coalesce(F.try_element_at("rows", F.lit(1)), F.array().cast("array<string>")),
        lambda h: F.lower(strip_outer_space(F.regexp_replace(h, r'^"+|"+$', ""))),
    )
    matches = F.filter(
        F.transform(header, lambda h, i: F.when(h.isin(*ID_HEADER_ALIASES), i + 1)), lambda i: i.isNotNull()
    )
    column = F.when(F.col("blank_first"), 1).otherwise(F.coalesce(F.try_element_at(matches, F.lit(1)), F.lit(1)))
    data = F.when(F.col("blank_first"), F.col("rows")).otherwise(F.slice("rows", 2, 1 << 30))
    values = files.select("path", F.explode(F.transform(data, lambda r: F.get(r, column - 1))).alias("raw"))
    ids = values.select("path", strip_outer_space("raw").alias("user_id")).where(F.col("user_id") != "")
    return ids.distinct()


def _header_index(header: Column, names: tuple[str, ...]) -> Column:
    """1-based index of the last header equal to one of ``names`` (trimmed, any case), else null."""
    hits = F.filter(
        F.transform(header, lambda h, i: F.when(F.lower(strip_outer_space(h)).isin(*names), i + 1)),
        lambda i: i.isNotNull(),
    )
    return F.try_element_at(hits, F.lit(-1))


def _first_header_index(header: Column, groups: tuple[tuple[str, ...], ...]) -> Column:
    return F.coalesce(*(_header_index(header, g) for g in groups))


def read_standings(uploads: DataFrame) -> DataFrame:
    """Typed leaderboard rows from standings CSVs, tolerating missing columns.

    An absent name column reads as ``''``, an absent number as 0, an absent id as
    null. A file without a header row fails the query.
    """
    files = parsed_files(uploads)
    header = F.try_element_at("rows", F.lit(1))
    guard = F.when(F.size("rows") == 0, F.raise_error(F.concat(F.lit("standings file has no header row: "), F.col("path"))))
    files = files.where(F.coalesce(guard.cast("boolean"), F.lit(True))).select(
        "path", "rows",
        _header_index(header, ("username",)).alias("i_name"),
        _header_index(header, ("score",)).alias("i_score"),
        _header_index(header, ("points",)).alias("i_points"),
        _header_index(header, ("bonus_items",)).alias("i_bonus"),
        _first_header_index(header, (("userid",), ("user_id",))).alias("i_id"),
    )
    records = files.select(
        "path", "i_name", "i_score", "i_points", "i_bonus", "i_id",
        F.posexplode(F.slice("rows", 2, 1 << 30)).alias("r0", "fields"),
    )

    def field(index: str) -> Column:
        return F.get(F.col("fields"), F.col(index) - 1)

    def number(index: str) -> Column:
        return F.when(F.col(index).isNull(), F.lit(0).cast(EXACT)).otherwise(clean_number(field(index)))

    return records.select(
        "path",
        (F.col("r0") + 2).cast("int").alias("row_no"),
        F.when(F.col("i_name").isNull(), F.lit("")).otherwise(field("i_name")).alias("username"),
        number("i_score").alias("score"),
        number("i_points").alias("points"),
        number("i_bonus").alias("bonus_items"),
        F.when(F.col("i_id").isNotNull(), field("i_id")).alias("user_id"),
    )


def read_prize_file(uploads: DataFrame) -> DataFrame:
    """Raw schedule rows (line_no, place, tokens, usd) from uploaded prize CSVs.

    Needs rank, tokens and usd headers (trimmed, any case); a file missing one
    gives no rows, so it pays nothing.
    """
    files = parsed_files(uploads)
    header = F.try_element_at("rows", F.lit(1))
    files = files.select(
        "rows",
        _header_index(header, ("rank",)).alias("i_rank"),
        _header_index(header, ("tokens",)).alias("i_tokens"),
        _header_index(header, ("usd",)).alias("i_usd"),
    ).where(F.col("i_rank").isNotNull() & F.col("i_tokens").isNotNull() & F.col("i_usd").isNotNull())
    records = files.select("i_rank", "i_tokens", "i_usd", F.posexplode(F.slice("rows", 2, 1 << 30)).alias("r0", "fields"))
    return records.select(
        (F.col("r0") + 2).cast("bigint").alias("line_no"),
        F.get(F.col("fields"), F.col("i_rank") - 1).alias("place"),
        F.get(F.col("fields"), F.col("i_tokens") - 1).alias("tokens"),
        F.get(F.col("fields"), F.col("i_usd") - 1).alias("usd"),
    )


def read_upload_folder(spark, folder: str) -> DataFrame:
    """Files under ``folder`` as upload rows: file_id, path, modified_at, content.

    Each file is read whole as UTF-8 text; ``path`` is relative to ``folder``
    (such as ``bans/black_list.csv``), ``modified_at`` is the file's modification
    time and ``file_id`` a stable hash of the path. Spark's file sources do not
    list zero-byte files, so an empty upload yields no row.
    """
    root = folder.rstrip("/")
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    relative = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?\Q" + root + r"\E/", "")
    return files.select(
        F.xxhash64(relative).alias("file_id"),
        relative.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def latest_file(uploads: DataFrame, path: str) -> DataFrame:
    """The most recently modified upload with exactly this path."""
    rows = uploads.where(F.col("path") == path)
    newest = rows.groupBy("path").agg(F.max_by(F.struct(*uploads.columns), F.struct("modified_at", "file_id")).alias("f"))
    return newest.select("f.*")


def source_last_modified(uploads: DataFrame, preferred: str, fallback: str, now) -> DataFrame:
    """When the published file was last updated: preferred path, else fallback, else ``now``."""
    times = uploads.where(F.col("path").isin(preferred, fallback)).agg(
        F.max(F.when(F.col("path") == preferred, F.col("modified_at"))).alias("p"),
        F.max(F.when(F.col("path") == fallback, F.col("modified_at"))).alias("f"),
    )
    return times.select(
        F.when(F.col("p").isNotNull(), F.lit(preferred)).when(F.col("f").isNotNull(), F.lit(fallback)).alias("source"),
        F.coalesce(F.col("p"), F.col("f"), F.lit(now)).alias("updated_at"),
    )
