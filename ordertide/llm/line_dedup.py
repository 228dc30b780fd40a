"""Delete runs of lines that repeat an earlier run, within a document or across documents.

A run counts from ``min_chars`` characters on.  The shortest runs of that size that start or end at a line which is not
blank are windows, and the smallest line hash in a window (the rightmost of equal ones) is its fingerprint, so that equal runs
share one.  Fingerprints found at one place only are dropped.  Around the others, matches extend both ways over every window
that holds the fingerprint and equals an earlier window; their later copies go, the first stays.  Each line of a repeated run
is in such a window: in the one that ends at it, or, too near the run's start for that, in the one from the run's first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.scratch import materialize


def _windows(lines: Column, min_chars: int) -> Column:
    """Windows from each line and up to each line: struct<first, last, mark, at, run>, or null where the text has too little."""

    def over(full: Column, back: Column) -> Column:
        def window(line: Column, i: Column) -> Column:
            def grow(so_far: Column, x: Column) -> Column:
                more = F.struct((so_far["chars"] + x["chars"]).alias("chars"), (so_far["n"] + 1).alias("n"))
                return F.when(so_far["chars"] >= min_chars, so_far).otherwise(more)

            start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("n"))
            # Each line has a character, so a window has at most min_chars lines.
            size = F.when(line["chars"] >= min_chars, F.struct(line["chars"].alias("chars"), F.lit(1).alias("n")))
            size = size.otherwise(F.aggregate(F.slice(full, i + 1, min_chars), start, grow))

            def described(part: Column) -> Column:
                end = F.element_at(part, -1)["at"]
                least = F.array_min(F.transform(part, lambda x: F.struct(x["hash"].alias("hash"), (-x["at"]).alias("back"))))
                return F.struct(
                    F.least(line["at"], end).alias("first"), F.greatest(line["at"], end).alias("last"), least["hash"].alias("mark"),
                    (-least["back"]).alias("at"), F.xxhash64(F.transform(part, lambda x: x["hash"]), back).alias("run"),
                )

            def cut(found: Column) -> Column:
                part = F.array(F.slice(full, i + 1, found["n"]))
                # A run that is also the shortest from its first line is listed there.
                needed = found["chars"] - F.when(back == 1, line["chars"]).otherwise(0)
                return F.when(needed >= min_chars, F.element_at(F.transform(part, described), 1))

            return F.element_at(F.transform(F.array(size), cut), 1)

        return F.transform(full, window)

    entries = F.transform(lines, lambda x, i: F.struct(F.length(x).alias("chars"), F.xxhash64(x).alias("hash"), i.alias("at")))
    both = F.transform(F.array(F.filter(entries, lambda x: x["chars"] > 0)), lambda x: F.flatten(F.transform(F.array(x, F.reverse(x)), over)))
    return F.flatten(both)


def dedupe_lines(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Remove later copies of repeated line runs: the rows and columns of ``docs`` with a shorter ``text``, and removed_lines.

    Documents come in the order of doc_id.  Lines end at line feeds and must be equal in every character; blank lines
    between equal lines do not matter and go with them.  A null text stays null, and a text may become empty.  Rows with the
    same doc_id (null too) and text count as one document and are treated alike.  A column ``removed_lines`` of ``docs`` is replaced.
    """
    docs = docs.drop("removed_lines")
    key = [F.col("doc_id").alias("doc"), F.xxhash64("text").alias("of")]
    cut = docs.where("text <> ''").select(*key, _windows(F.split("text", "\n"), min_chars).alias("windows"))
    windows = cut.select("doc", "of", F.explode("windows").alias("w")).where("w IS NOT NULL").select("doc", "of", "w.*")
    windows = materialize(windows, "line-windows")

    place = F.struct("doc", "of", "at")
    shared = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("mark")
    matches = windows.join(shared, "mark")
    origin = matches.groupBy("run").agg(F.min(F.struct("doc", "of", "first", "last")).alias("o"), F.max(F.struct("doc", "of", "first")).alias("z"))
    origin = origin.where("struct(o.doc, o.of, o.first) <> z").select("run", "o")
    elsewhere = ~(F.col("doc").eqNullSafe(F.col("o.doc")) & (F.col("of") == F.col("o.of")))
    later = matches.join(origin, "run").where(elsewhere | (F.col("first") > F.col("o.last")))
    removed = later.groupBy("doc", "of").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    removed = removed.select("doc", "of", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("gone"))

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("h"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc")) & (F.col("h") == F.col("of"))
    joined = rows.join(removed, same, "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.element_at(F.transform(F.array(F.split("row.text", "\n")), rest), 1))
    out = [text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*out, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
