"""IDX archives: image files (magic 2051) and label files (magic 2049).

Headers are big-endian 32-bit integers, parsed with built-in binary
functions.  Records are cut out of each archive with one array of
``substring`` calls and exploded, so the archive bytes are never copied into
every output row.  A record exists only if the header count covers it and all
its bytes are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.binary import big_endian_u32, unsigned_bytes

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
IMAGE_SUFFIX = "-images-idx3-ubyte"
LABEL_SUFFIX = "-labels-idx1-ubyte"


def archive_set(path: Column, suffix: str) -> Column:
    """The archive set: the path without a leading ``idx/`` and without the IDX suffix."""
    return F.regexp_replace(path, f"^idx/|{suffix}$", "")


def _present(count: Column, length: Column, header: int, record: Column) -> Column:
    """Records both announced by the header and fully stored in the file."""
    stored = F.floor((length - header) / record).cast("long")
    return F.greatest(F.least(count, stored), F.lit(0))


def image_headers(archives: DataFrame) -> DataFrame:
    """Image archives with ``set, count, height, width, present``."""
    c = F.col("content")
    files = archives.filter(F.col("path").endswith(IMAGE_SUFFIX))
    heads = files.select(
        "path",
        "content",
        archive_set(F.col("path"), IMAGE_SUFFIX).alias("set"),
        big_endian_u32(c, 0).alias("magic"),
        big_endian_u32(c, 4).alias("count"),
        big_endian_u32(c, 8).alias("height"),
        big_endian_u32(c, 12).alias("width"),
        F.length(c).alias("length"),
    ).filter((F.col("magic") == IMAGE_MAGIC) & F.col("width").isNotNull())
    rc = F.try_multiply("height", "width")  # null where a corrupt header overflows
    return heads.withColumn("present", F.when(rc > 0, _present(F.col("count"), F.col("length"), 16, rc)).otherwise(0))


def read_images(archives: DataFrame) -> DataFrame:
    """One row per stored image: ``set, ordinal, width, height, pixels``."""
    heads = image_headers(archives)
    rc = F.try_multiply("height", "width")
    records = F.when(
        F.col("present") > 0,
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("present") - 1),
            lambda i: F.struct(
                i.alias("ordinal"),
                F.substr(F.col("content"), F.try_add(F.try_multiply(i, rc), F.lit(17)).try_cast("int"), rc.try_cast("int")).alias("bytes"),
            ),
        ),
    ).otherwise(F.array())
    exploded = heads.select("set", "width", "height", F.inline(records))
    return exploded.select("set", "ordinal", F.col("width").try_cast("int").alias("width"), F.col("height").try_cast("int").alias("height"), unsigned_bytes(F.col("bytes")).alias("pixels"))


def label_headers(archives: DataFrame) -> DataFrame:
    c = F.col("content")
    files = archives.filter(F.col("path").endswith(LABEL_SUFFIX))
    heads = files.select(
        "path",
        "content",
        archive_set(F.col("path"), LABEL_SUFFIX).alias("set"),
        big_endian_u32(c, 0).alias("magic"),
        big_endian_u32(c, 4).alias("count"),
        F.length(c).alias("length"),
    ).filter((F.col("magic") == LABEL_MAGIC) & F.col("count").isNotNull())
    return heads.withColumn("present", _present(F.col("count"), F.col("length"), 8, F.lit(1)))


def read_labels(archives: DataFrame) -> DataFrame:
    """One row per stored label: ``set, ordinal, label`` (unsigned byte)."""
    heads = label_headers(archives)
    labels = F.when(
        F.col("present") > 0,
        F.slice(unsigned_bytes(F.col("content")), 9, F.col("present").cast("int")),
    ).otherwise(F.array().cast("array<int>"))
    exploded = heads.select("set", F.posexplode(labels).alias("ordinal", "label"))
    return exploded.select("set", F.col("ordinal").cast("long").alias("ordinal"), "label")


def paired_records(archives: DataFrame) -> DataFrame:
    """Image ``i`` with label ``i`` of the same set: ``set, ordinal, width, height, label, pixels``.

    Archives are joined by set while still packed, and records are cut out afterwards, so no unpacked pixels are
    shuffled; where the label files are small enough to broadcast, the image files do not move at all.
    """
    labels = label_headers(archives).select("set", F.col("content").alias("labels"), F.col("present").alias("labelled"))
    both = image_headers(archives).join(labels, "set").withColumn("paired", F.least("present", "labelled")).filter("paired > 0")
    size = F.try_multiply("height", "width")
    records = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("paired") - 1),
        lambda i: F.struct(
            i.alias("ordinal"),
            F.substr(F.col("content"), (i * size + 17).try_cast("int"), size.try_cast("int")).alias("bytes"),
            F.conv(F.hex(F.substr(F.col("labels"), (i + 9).cast("int"), F.lit(1))), 16, 10).cast("int").alias("label"),
        ),
    )
    cut = both.select("set", "width", "height", F.inline(records))
    sides = [F.col(c).try_cast("int").alias(c) for c in ("width", "height")]
    return cut.select("set", "ordinal", *sides, "label", unsigned_bytes(F.col("bytes")).alias("pixels"))


def unpaired_counts(archives: DataFrame) -> DataFrame:
    """Per set, from the headers alone: records with an image but no label and with a label but no image."""
    images = image_headers(archives).filter("present > 0").select("set", F.col("present").alias("images"))
    labels = label_headers(archives).filter("present > 0").select("set", F.col("present").alias("labels"))
    i, n = F.coalesce("images", F.lit(0)), F.coalesce("labels", F.lit(0))
    return images.join(labels, "set", "full_outer").select(
        "set", F.greatest(i - n, F.lit(0)).alias("images_without_label"), F.greatest(n - i, F.lit(0)).alias("labels_without_image")
    )
