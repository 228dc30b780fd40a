"""Document fingerprints by winnowing.

A text is read as lower-case words.  Every run of ``GRAM`` words is hashed, and of every ``WINDOW``
consecutive hashes the smallest is kept, the rightmost of equal ones, with its position.  Two texts that
share ``GRAM`` + ``WINDOW`` - 1 words in a row therefore share a fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8

_LOW = 0xFFFFFFFF


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected hashes in order of position: array<long> with the hash above and the position's complement below.

    A text of fewer than ``gram`` words is hashed as a whole, and one of fewer than ``window`` hashes is
    one window.  A text without words, like null, has no fingerprint (an empty array).
    """

    def minima(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - window, F.lit(0))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.array_min(F.slice(hashes, i, window))))

    def hashes(words: Column) -> Column:
        def at(i: Column) -> Column:
            run = [F.get(words, i + j) for j in range(gram)]
            return F.hash(*run).cast("long") * (_LOW + 1) + (F.lit(_LOW) - i)

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))), at)

    words = F.filter(F.split(F.lower(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return _let(words, lambda w: F.when(F.size(w) > 0, _let(hashes(w), minima)).otherwise(F.array().cast("array<long>")))


def as_text(selected: Column) -> Column:
    """The fingerprint as ``position:hash`` pairs, comma-joined, the hash in hexadecimal."""

    def pair(x: Column) -> Column:
        position = F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW))
        return F.concat(position.cast("string"), F.lit(":"), F.lower(F.hex(F.shiftright(x, 32).bitwiseAND(F.lit(_LOW)))))

    return F.array_join(F.transform(selected, pair), ",")


def likeness(a: Column, b: Column) -> Column:
    """Shared over all distinct hashes of two fingerprints, positions aside; 1 for two empty ones."""

    def distinct(x: Column) -> Column:
        return F.array_distinct(F.transform(x, lambda y: F.shiftright(y, 32)))

    def share(pair: Column) -> Column:
        both = F.size(pair["a"]) + F.size(pair["b"])
        return F.when(both == 0, F.lit(1.0)).otherwise(_let(F.size(F.array_intersect(pair["a"], pair["b"])), lambda n: n / (both - n)))

    return _let(F.struct(distinct(a).alias("a"), distinct(b).alias("b")), share)


def fingerprint_documents(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``fingerprint`` (text, see ``as_text``) to every row; all other columns stay.

    Equal texts have equal fingerprints, and null and empty texts an empty one.  A column ``fingerprint``
    of ``docs`` is replaced.
    """
    return docs.withColumn("fingerprint", as_text(fingerprint("text", gram, window)))
