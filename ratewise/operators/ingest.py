"""The archive load job: parse both members of every archive and join titles.

Each archive carries its own catalogue, so ratings are joined to the
catalogue line of the *same* archive with the same item id (the last such
line when an id repeats).  The join key (archive_id, item_id) is hot for a
blockbuster item; adaptive execution splits that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.archives import archive_lines, unreadable_archives
from ratewise.sources.exports import parse_catalogue_lines, parse_rating_lines

RATINGS_MEMBER = "/ratings.dat"
CATALOGUE_MEMBER = "/movies.dat"


def parsed_archive_ratings(unpacked: DataFrame) -> DataFrame:
    lines = archive_lines(unpacked).where(F.col("member").endswith(RATINGS_MEMBER))
    return parse_rating_lines(lines)


def parsed_archive_catalogue(unpacked: DataFrame) -> DataFrame:
    lines = archive_lines(unpacked).where(F.col("member").endswith(CATALOGUE_MEMBER))
    return parse_catalogue_lines(lines)


def latest_archive_catalogue(catalogue: DataFrame) -> DataFrame:
    """Per (archive_id, item_id): title and genres of the line with the highest line_no."""
    return (
        catalogue.where(F.col("ok"))
        .groupBy("archive_id", "item_id")
        .agg(F.max(F.struct("line_no", "title", "genres")).alias("v"))
        .select("archive_id", "item_id", "v.title", "v.genres")
    )


def ingest_archives(unpacked: DataFrame) -> DataFrame:
    """One row per parsed rating line of every archive, with its archive's title and genres."""
    ratings = parsed_archive_ratings(unpacked).where(F.col("ok"))
    titles = latest_archive_catalogue(parsed_archive_catalogue(unpacked))
    joined = ratings.join(titles, ["archive_id", "item_id"], "left")
    return joined.select(
        "archive_id", "line_no", "user_id", "item_id", "rating", "ts", "title", "genres"
    )


def archive_quarantine(unpacked: DataFrame) -> DataFrame:
    """Lines of either member that did not parse, with archive, member and line number."""
    bad_ratings = parsed_archive_ratings(unpacked).where(~F.col("ok"))
    bad_catalogue = parsed_archive_catalogue(unpacked).where(~F.col("ok"))
    cols = ["archive_id", "path", "member", "line_no"]
    return bad_ratings.select(*cols).unionByName(bad_catalogue.select(*cols))


def write_archive_load(unpacked: DataFrame, path: str) -> dict[str, str]:
    """Write typed ratings, parsed catalogue, quarantine and unreadable archives.

    ``unpacked`` should be materialised so the archives are opened once.
    """
    out = {
        "ratings": f"{path}/ratings",
        "catalogue": f"{path}/catalogue",
        "quarantine": f"{path}/quarantine",
        "unreadable": f"{path}/unreadable",
    }
    ingest_archives(unpacked).write.parquet(out["ratings"])
    parsed_archive_catalogue(unpacked).where(F.col("ok")).drop("ok").write.parquet(out["catalogue"])
    archive_quarantine(unpacked).write.parquet(out["quarantine"])
    unreadable_archives(unpacked).write.parquet(out["unreadable"])
    return out
