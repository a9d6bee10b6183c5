"""What free-text change requests ask for.

Order lines list changes by ingredient id, but some hold texts such as ``no onions please``. Their
words are compared with those of ingredient names, one letter off at most. Two words are
that close only if they are equal once each has lost at most one letter, so both sides are indexed by their
words with each letter left out in turn, and meet in an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewise.functions.text import junk_pieces

#: Shorter words are too often one letter off something else.
LEAST_LETTERS = 4


def _words(text: Column) -> Column:
    """The distinct words of a lower-cased text: unbroken runs of letters of any script."""
    return F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)), lambda w: F.length(w) >= LEAST_LETTERS)


def _indexed(words: DataFrame) -> DataFrame:
    """``words`` (``word``) with a row for each ``key``: the word, and the word without one of its letters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))),
    )
    return words.withColumn("key", F.explode(F.array_distinct(F.array_append(shorter, F.col("word")))))


def junk_change_matches(raw_lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """``list_name, request, times, topping_ids``: each free-text request, how often it came, and ingredients it may mean."""
    pieces = raw_lines.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("list_name"), junk_pieces(name).alias("requests")) for name in ("exclusions", "extras")
    ))).alias("list")).select("list.list_name", F.explode("list.requests").alias("request"))
    requests = pieces.groupBy("list_name", "request").agg(F.count(F.lit(1)).alias("times"))

    names = toppings.where("topping_id is not null and topping_name is not null")
    known = _indexed(names.select("topping_id", F.explode(_words(F.lower("topping_name"))).alias("word")))
    asked = _indexed(requests.select("request", F.explode(_words(F.col("request"))).alias("word")).distinct())
    close = asked.join(known.withColumnRenamed("word", "name_word"), "key").where(F.levenshtein("word", "name_word") <= 1)
    matches = close.groupBy("request").agg(F.sort_array(F.collect_set("topping_id")).alias("topping_ids"))
    return requests.join(matches, "request", "left").select(
        "list_name", "request", "times", F.coalesce("topping_ids", F.array().cast("array<int>")).alias("topping_ids")
    )


# Words are one letter off if they agree before some place, and after it once a letter is replaced, added or left out.
JUNK_CHANGE_MATCHES_SQL = r"""
WITH pieces AS (
  SELECT list_name, lower(trim(piece)) AS request
  FROM (SELECT 'exclusions' AS list_name, exclusions AS list FROM customer_orders
        UNION ALL SELECT 'extras', extras FROM customer_orders), unnest(string_split(list, ',')) AS u(piece)
  WHERE list IS NOT NULL AND lower(trim(list)) NOT IN ('', 'null', 'nan')
), requests AS (
  SELECT list_name, request, count(*) AS times FROM pieces
  WHERE request != '' AND NOT regexp_full_match(request, '[0-9]+') GROUP BY ALL
), asked AS (
  SELECT DISTINCT request, w FROM requests, unnest(regexp_extract_all(request, '\p{L}+')) AS u(w) WHERE length(w) >= 4
), known AS (
  SELECT topping_id, n FROM pizza_toppings, unnest(regexp_extract_all(lower(topping_name), '\p{L}+')) AS u(n)
  WHERE topping_id IS NOT NULL AND length(n) >= 4
), matches AS (
  SELECT request, list_sort(list(DISTINCT topping_id)) AS ids FROM asked, known
  WHERE w = n OR len(list_filter(range(0, 1 + greatest(length(w), length(n))), lambda i: left(w, i) = left(n, i) AND i <= least(length(w), length(n)) AND (
      substring(w, i + 2) = substring(n, i + 2) OR substring(w, i + 1) = substring(n, i + 2) OR substring(w, i + 2) = substring(n, i + 1)))) > 0
  GROUP BY request
)
SELECT list_name, request, times, coalesce(ids, []) AS topping_ids FROM requests LEFT JOIN matches USING (request)
"""
