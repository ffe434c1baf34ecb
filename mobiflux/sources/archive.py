"""Raw-line reader for loose CSV files and CSV members of ZIP archives.

Columns are bound by each file's own header, as Spark's CSV reader would bind a scan of
several files by position and silently swap columns where they are ordered differently.
Output is the raw-lines shape the cleaning step takes, every field as text.

* Loose files are grouped by header, and Spark's reader scans each group, so that a large
  file is read by many tasks.
* Archive members are unpacked as streams, one member per task, which reads
  only its range of the archive.

Headers and archives are opened by ``pyarrow.fs`` on the executors: shared folders, HDFS, S3 and GCS.
The functions that run there use the standard library and pyarrow only, so they
are shipped by value and need no package installed.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiflux.functions import is_read_member
from mobiflux.session import sized_broadcast
from mobiflux.sources.files import escape_glob, exists, qualified

# Bytes of text parsed at once; a task holds a few of these blocks, however large the file is.
BLOCK_BYTES = 4 * 1024 * 1024


def raw_lines_schema(columns: tuple[str, ...]) -> T.StructType:
    fields = [
        T.StructField("source_path", T.StringType(), False),
        T.StructField("source_member", T.StringType(), True),
        T.StructField("row_no", T.LongType(), False),
    ]
    fields += [T.StructField(c, T.StringType(), True) for c in columns]
    return T.StructType(fields)


def _opener():
    """A function that opens a file, by the path Spark reports, for reading by ranges."""

    def open_file(path: str):
        from urllib.parse import quote

        from pyarrow import fs

        scheme, _, rest = path.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
        store, inside = fs.FileSystem.from_uri(quote(path, safe=":/@"))
        return store.open_input_file(inside)

    return open_file


def _line_batches(columns: tuple[str, ...], required: tuple[str, ...], block_bytes: int = BLOCK_BYTES):
    """A function giving the lines of one CSV text, read as a stream, as Arrow batches."""

    def batches(open_text, label: str, path: str, member: str | None):
        import csv
        import io

        import pyarrow as pa
        from pyarrow import csv as arrow_csv

        with open_text() as stream:
            first = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="").readline()
        header = next(csv.reader([first]), [])
        if not header:
            return
        for name in required:
            if name not in header:
                raise ValueError(f"{label}: missing column '{name}'")
        convert = arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()), include_columns=list(columns), include_missing_columns=True, strings_can_be_null=False
        )
        done = 0
        with open_text() as stream:
            try:
                for part in arrow_csv.open_csv(stream, arrow_csv.ReadOptions(block_size=block_bytes), convert_options=convert):
                    n = len(part)
                    keys = [pa.repeat(pa.scalar(x, pa.string()), n) for x in (path, member)]
                    numbers = pa.array(range(done + 1, done + n + 1), pa.int64())
                    yield pa.RecordBatch.from_arrays([*keys, numbers, *part.columns], ["source_path", "source_member", "row_no", *columns])
                    done += n
            except pa.ArrowInvalid as error:
                raise ValueError(f"{label}: {error}") from error

    return batches


def make_parser(columns: tuple[str, ...], required: tuple[str, ...], base_len: int):
    """Parser for loaded files (path, content), loose ones and archives; a closure over plain values only."""
    lines = _line_batches(columns, required)

    def parse(batches):
        import io
        import zipfile

        for batch in batches:
            for full_path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                path = full_path[base_len:]
                if path.endswith(".zip"):
                    with zipfile.ZipFile(io.BytesIO(content)) as archive:
                        for name in archive.namelist():
                            if name.endswith(".csv") and "/" not in name and not name.startswith("."):
                                yield from lines(lambda: archive.open(name), f"{path}!{name}", path, name)
                elif path.endswith(".csv"):
                    yield from lines(lambda: io.BytesIO(content), path, path, None)

    return parse


def _files(spark: SparkSession, raw_root: str, relative: str, ending: str) -> DataFrame:
    """(path, length, modificationTime) of the files with an ending; their contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ending}")
    return found.load(escape_glob(f"{raw_root.rstrip('/')}/{relative}")).select("path", "length", "modificationTime")


def _directly_in(spark: SparkSession, raw_root: str, relative: str) -> Column:
    start = f"{qualified(spark, raw_root).rstrip('/')}/{relative.rstrip('/')}/"
    return F.col("path").startswith(start) & (F.locate("/", F.col("path"), len(start) + 1) == 0)


def _reader_of_first_lines():
    open_file = _opener()

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            paths, found = batch.column("path").to_pylist(), []
            for path in paths:
                with open_file(path) as file:
                    line = b""
                    while not line.endswith(b"\n") and (more := file.read(65536)):
                        line += more[: more.find(b"\n") + 1 or len(more)]
                found.append(line.decode("utf-8-sig").rstrip("\r\n"))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(found, pa.string())], ["path", "line"])

    return read


def _numbered(lines: DataFrame) -> DataFrame:
    """The lines with ``file`` (its name) and ``row_no``, which counts the lines of a file from 1.

    A file may be read in blocks by many tasks. Lines are numbered within a block as
    they are read, and a first pass counts those of the blocks before it.
    """
    keyed = lines.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
    )
    blocks = keyed.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    offsets = blocks.select("_file", "_block", (before - F.col("_first") + 1).alias("_shift"))
    found = keyed.join(sized_broadcast(offsets), ["_file", "_block"])
    name = F.url_decode(F.replace(F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B")))
    return found.withColumn("row_no", F.col("_at") + F.col("_shift")).withColumn("file", name)


def read_loose_lines(
    spark: SparkSession, raw_root: str, relative_folder: str, columns: tuple[str, ...], required: tuple[str, ...] = ()
) -> DataFrame:
    """Raw lines of the ``.csv`` files directly in a folder: one splittable scan per header layout.

    Fields hold no line breaks. Blank lines are not counted, and a line with too few or too many fields fails the read.
    """
    import csv

    folder = relative_folder.rstrip("/")
    files = _files(spark, raw_root, folder, ".csv").where(_directly_in(spark, raw_root, folder) & (F.col("length") > 0))
    layouts: dict[str, list[str]] = defaultdict(list)
    for row in files.select("path").mapInArrow(_reader_of_first_lines(), "path string, line string").collect():  # one short row per file
        layouts[row["line"]].append(row["path"])
    parts = []
    for line, paths in sorted(layouts.items()):
        header = next(csv.reader([line]), [])
        for name in required:
            if name not in header:
                raise ValueError(f"{min(paths)}: missing column '{name}'")
        schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(header))])
        options = {"header": True, "escape": '"', "mode": "FAILFAST", "columnPruning": False, "maxCharsPerColumn": -1}
        lines = _numbered(spark.read.schema(schema).options(**options).csv([escape_glob(p) for p in paths]))
        # Spark reads empty fields as NULL; here only a column that the file lacks is NULL
        at = {name: F.coalesce(f"c{k}", F.lit("")) for k, name in enumerate(header)}
        fields = [at.get(c, F.lit(None).cast("string")).alias(c) for c in columns]
        path = F.concat(F.lit(f"{folder}/"), F.col("file")).alias("source_path")
        parts.append(lines.select(path, F.lit(None).cast("string").alias("source_member"), "row_no", *fields))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], raw_lines_schema(tuple(columns)))


def _member_reader(columns: tuple[str, ...], required: tuple[str, ...], base_len: int, block_bytes: int):
    open_file, lines = _opener(), _line_batches(columns, required, block_bytes)

    def read(batches):
        import zipfile

        for batch in batches:
            for full_path, member in zip(batch.column("full_path").to_pylist(), batch.column("member").to_pylist()):
                path = full_path[base_len:]
                with open_file(full_path) as file, zipfile.ZipFile(file) as archive:
                    yield from lines(lambda: archive.open(member), f"{path}!{member}", path, member)

    return read


def read_archived_lines(
    spark: SparkSession,
    raw_root: str,
    relative_folder: str,
    columns: tuple[str, ...],
    required: tuple[str, ...] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Raw lines of the CSV members of the ``.zip`` files directly in a folder, one task per member."""
    base = qualified(spark, raw_root).rstrip("/") + "/"
    members = list_archive_members(spark, raw_root, relative_folder).withColumn("path", F.concat(F.lit(base), "path"))
    members = members.where(_directly_in(spark, raw_root, relative_folder) & is_read_member("path", "member"))
    names = [(k, *r) for k, r in enumerate(members.select("path", "member").distinct().orderBy("path", "member").collect())]
    listed = spark.createDataFrame(names, "id long, full_path string, member string")
    tasks = spark.range(0, len(names), 1, max(len(names), 1)).join(F.broadcast(listed), "id").select("full_path", "member")
    return tasks.mapInArrow(_member_reader(tuple(columns), tuple(required), len(base), block_bytes), raw_lines_schema(tuple(columns)))


def read_raw_lines(
    spark: SparkSession,
    raw_root: str,
    relative_folder: str,
    columns: tuple[str, ...],
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Raw lines of every ``.csv`` and ``.zip`` file directly in ``raw_root/relative_folder``.

    ``columns`` are bound by name in each file (absent ones are NULL); a file
    lacking any ``required`` column fails the read, naming the file.
    """
    if not exists(spark, f"{raw_root.rstrip('/')}/{relative_folder}"):
        return spark.createDataFrame([], raw_lines_schema(tuple(columns)))
    loose = read_loose_lines(spark, raw_root, relative_folder, columns, required)
    return loose.unionByName(read_archived_lines(spark, raw_root, relative_folder, columns, required))


def read_health_lines(spark: SparkSession, raw_root: str, paths: list[str]) -> DataFrame:
    """Raw lines of the given health files (relative paths), bound by header.

    Missing paths must be filtered out beforehand (see ``scan_keyed_files``).
    """
    base = qualified(spark, raw_root).rstrip("/") + "/"
    columns = ("data", "casi_media7gg")
    if not paths:
        return spark.createDataFrame([], raw_lines_schema(columns))
    files = spark.read.format("binaryFile").load(
        [escape_glob(f"{raw_root.rstrip('/')}/{p}") for p in paths]
    ).select("path", "content")
    parser = make_parser(columns, columns, len(base))
    return files.mapInArrow(parser, raw_lines_schema(columns))


def _member_lister(base_len: int):
    open_file = _opener()

    def list_members(batches):
        import zipfile

        import pyarrow as pa

        for batch in batches:
            found = []
            for full_path, time in zip(batch.column("path").to_pylist(), batch.column("modificationTime").to_pylist()):
                with open_file(full_path) as file, zipfile.ZipFile(file) as archive:
                    found += [(full_path[base_len:], m.filename, m.file_size, time) for m in archive.infolist() if not m.is_dir()]
            types = {"path": pa.string(), "member": pa.string(), "size_bytes": pa.int64(), "modified_at": pa.timestamp("us", tz="UTC")}
            columns = list(zip(*found)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    return list_members


def list_archive_members(spark: SparkSession, raw_root: str, relative: str) -> DataFrame:
    """One row per member of every ``.zip`` under ``raw_root/relative``, sizes uncompressed.

    Executors read the archives' central directories only; ``modified_at`` is the archive's time.
    """
    base = qualified(spark, raw_root).rstrip("/") + "/"
    archives = _files(spark, raw_root, relative, ".zip").select("path", "modificationTime")
    schema = "path string, member string, size_bytes bigint, modified_at timestamp"
    return archives.mapInArrow(_member_lister(len(base)), schema)


def _member_digester(base_len: int):
    def digest(batches):
        import hashlib
        import io
        import zipfile

        import pyarrow as pa

        for batch in batches:
            paths, members, sizes, digests = [], [], [], []
            for full_path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        paths.append(full_path[base_len:])
                        members.append(info.filename)
                        sizes.append(info.file_size)
                        digests.append(hashlib.md5(zf.read(info)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(members, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.string())],
                names=["path", "member", "size_bytes", "md5"],
            )

    return digest


def file_digests(spark: SparkSession, raw_root: str, relative: str) -> DataFrame:
    """MD5 of every loose file and every archive member under ``raw_root/relative``.

    Loose files are hashed JVM-side (``md5`` of the ``binaryFile`` content);
    archives are opened on the executors and each member is hashed there.
    """
    base = qualified(spark, raw_root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(f"{raw_root.rstrip('/')}/{relative}"))
    )
    loose = files.where(~F.col("path").endswith(".zip")).select(
        F.expr(f"substring(path, {len(base) + 1})").alias("path"),
        F.lit(None).cast("string").alias("member"),
        F.col("length").alias("size_bytes"),
        F.md5("content").alias("md5"),
    )
    members = files.where(F.col("path").endswith(".zip")).select("path", "content").mapInArrow(
        _member_digester(len(base)), "path string, member string, size_bytes bigint, md5 string"
    )
    return loose.unionByName(members)
