"""Online course catalogue: join to instructors, keyword search, top course, ranking.

Courses and instructors are both large.  The join is left to adaptive
execution: it broadcasts the instructor side only when its measured size is
under the broadcast threshold, and otherwise sort-merge joins with skewed
partitions split (one instructor teaches about 5% of courses).  NULL
instructor ids never match and are filtered before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import matches
from tessera.operators.grouping import Key, group_first
from tessera.operators.sequence import number_in_order
from tessera.sources.tables import read_table

SPARK_KEYWORD = "spark"
INTERVIEW_PATTERN = "interviews?"
# Courses must be created strictly after this instant (UTC).
CREATED_AFTER = "2018-01-01 00:00:00+00:00"


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """Inner join of courses to instructors; repeated rows multiply."""
    c = read_table(spark, root, "courses").alias("c")
    i = read_table(spark, root, "instructors").alias("i")
    joined = c.join(i, F.col("c.instructors_id") == F.col("i.id"), "inner")
    return joined.select(
        F.col("c.id").alias("course_id"),
        F.col("c.title").alias("course_title"),
        F.col("c.created").alias("created"),
        F.col("c.rating").alias("rating"),
        F.col("c.instructors_id").alias("instructors_id"),
        F.col("i.display_name").alias("display_name"),
        F.col("i.job_title").alias("job_title"))


def top_keyword_instructor(joined: DataFrame, keyword: str = SPARK_KEYWORD,
                           created_after: str = CREATED_AFTER) -> DataFrame:
    """Instructor of the best-rated matching course created after the cut-off.

    Case-insensitive substring match; NULL ratings rank last; ties go to the
    smallest course id.  ``orderBy`` + ``limit`` plans as a top-k, not a sort.
    """
    cutoff = F.expr(f"timestamp'{created_after}'")
    hits = joined.filter(F.lower("course_title").contains(keyword) & (F.col("created") > cutoff))
    best = hits.orderBy(F.col("rating").desc_nulls_last(), F.col("course_id").asc_nulls_last()).limit(1)
    return best.select("display_name", "job_title")


def top_spark_instructor(spark: SparkSession, root: str) -> DataFrame:
    return top_keyword_instructor(catalog(spark, root))


def ranked_courses(courses: DataFrame, pattern: str = INTERVIEW_PATTERN) -> DataFrame:
    """Courses whose lower-cased title matches ``pattern``, ranked.

    ``course_rating`` is the rating rounded half up to one decimal;
    ``position`` follows rounded rating, then newest, then id (NULLs last).
    """
    hits = courses.filter(matches(F.lower("title"), pattern)).select(
        "id", "title", F.round("rating", 1).alias("course_rating"), "created")
    order = [F.col("course_rating").desc_nulls_last(), F.col("created").desc_nulls_last(),
             F.col("id").asc_nulls_last()]
    return number_in_order(hits, order)


def interview_course_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ranked_courses(read_table(spark, root, "courses"))


def rating_by_job_title(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows, rated rows and mean rating per job title (exact text)."""
    return (catalog(spark, root).groupBy("job_title")
            .agg(F.count(F.lit(1)).alias("courses"),
                 F.count("rating").alias("rated_courses"),
                 F.avg("rating").alias("avg_rating")))


def instructor_top_course(spark: SparkSession, root: str) -> DataFrame:
    """Per instructor id: course count and the best course.

    Best = rating descending, then newest, then smallest id, NULLs last.
    Instructors need not exist in the instructor table.
    """
    courses = read_table(spark, root, "courses").filter(F.col("instructors_id").isNotNull())
    order = [Key(F.col("rating"), descending=True),
             Key(F.unix_micros("created"), descending=True),
             Key(F.col("id"))]
    payload = {"id": F.col("id"), "title": F.col("title"), "rating": F.col("rating")}
    return group_first(courses, ["instructors_id"], order, payload,
                       [F.count(F.lit(1)).alias("courses")])


def created_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Courses, rated courses, mean rating and courses with a known instructor per creation year.

    The instructor check is a left join to the distinct instructor ids, so
    repeated instructor rows never multiply courses.  Years are calendar
    years in the session time zone (UTC with the library's settings);
    courses without a creation time form a NULL year.
    """
    courses = read_table(spark, root, "courses")
    known = read_table(spark, root, "instructors").select(F.col("id").alias("_iid")).distinct()
    flagged = courses.join(known, courses["instructors_id"] == known["_iid"], "left")
    return (flagged.groupBy(F.year("created").alias("year"))
            .agg(F.count(F.lit(1)).alias("courses"), F.count("rating").alias("rated_courses"),
                 F.avg("rating").alias("avg_rating"),
                 F.count("_iid").alias("with_instructor")))


def run_courses_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Catalogue, top keyword instructor and interview ranking in one run.

    Reads both inputs with their declared schemas and replaces the outputs
    under ``output_dir``.  Returns the catalogue as written.
    """
    out = output_dir.rstrip("/")
    joined = catalog(spark, input_root)
    joined.write.mode("overwrite").parquet(f"{out}/course_catalog")
    written = spark.read.parquet(f"{out}/course_catalog")
    top_keyword_instructor(written).write.mode("overwrite").parquet(f"{out}/top_spark_instructor")
    ranked_courses(read_table(spark, input_root, "courses")).write.mode("overwrite").parquet(
        f"{out}/interview_course_ranking")
    return written


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
CATALOG_SQL = """
SELECT c.id AS course_id, c.title AS course_title, c.created, c.rating, c.instructors_id,
       i.display_name, i.job_title
FROM courses c JOIN instructors i ON c.instructors_id = i.id
"""

TOP_SPARK_INSTRUCTOR_SQL = """
SELECT display_name, job_title FROM (""" + CATALOG_SQL + """) j
WHERE lower(course_title) LIKE '%spark%' AND created > TIMESTAMPTZ '2018-01-01 00:00:00+00'
ORDER BY rating DESC NULLS LAST, course_id ASC
LIMIT 1
"""

INTERVIEW_RANKING_SQL = """
WITH k AS (
  SELECT id, title,
         round(CAST(CAST(rating AS VARCHAR) AS DECIMAL(38, 10)), 1)::DOUBLE AS course_rating, created
  FROM courses WHERE regexp_matches(lower(title), 'interviews?'))
SELECT id, title, course_rating, created,
       (row_number() OVER (ORDER BY course_rating DESC NULLS LAST, created DESC NULLS LAST,
                           id ASC NULLS LAST))::INTEGER AS position
FROM k
"""

RATING_BY_JOB_TITLE_SQL = """
SELECT job_title, count(*)::BIGINT AS courses, count(rating)::BIGINT AS rated_courses, avg(rating) AS avg_rating
FROM (""" + CATALOG_SQL + """) j GROUP BY job_title
"""

INSTRUCTOR_TOP_COURSE_SQL = """
WITH r AS (
  SELECT instructors_id, id, title, rating,
         count(*) OVER (PARTITION BY instructors_id) AS courses,
         row_number() OVER (PARTITION BY instructors_id
                            ORDER BY rating DESC NULLS LAST, created DESC NULLS LAST, id ASC NULLS LAST) AS rn
  FROM courses WHERE instructors_id IS NOT NULL)
SELECT instructors_id, courses::BIGINT AS courses, id, title, rating FROM r WHERE rn = 1
"""

CREATED_BY_YEAR_SQL = """
SELECT year(c.created)::INTEGER AS year, count(*)::BIGINT AS courses, count(c.rating)::BIGINT AS rated_courses,
       avg(c.rating) AS avg_rating, count(k.id)::BIGINT AS with_instructor
FROM courses c LEFT JOIN (SELECT DISTINCT id FROM instructors) k ON c.instructors_id = k.id
GROUP BY 1
"""
