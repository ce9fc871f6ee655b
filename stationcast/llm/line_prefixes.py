"""Word frequencies, prefiltering and prefix signatures for the line similarity join.

The prefilter joins lines on a single rare prefix word. That join key is not selective enough when a
prefix contains a common word or a line is too long for the bitmap filter to be effective. Those
lines are joined on word pairs instead (Wang et al. 2016). Words are hashed into c groups, called
colours, so two of the first c + 1 words that two lines share must have the same colour. A line's
signatures are therefore the same-colour pairs in its prefix, extended by c words. The size band of
the smaller line determines c, which keeps the number of signatures linear.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line's parity bitmap has four 64-bit words; each token flips one bit. The prefilter uses two.
BITMAPS = [f"bitmap_{word}" for word in range(4)]
_PREFILTER_BITMAPS = BITMAPS[:2]

# The prefilter bitmap is no longer selective once a match may omit this many of a line's words.
_PREFILTER_SLACK_WORDS = 48

_HASH_BUCKETS = 1 << 21
_MAX_SIZE = 2**31 - 1

# A token is a word's hash with its frequency class, 4 * log2(count), in the most significant byte.
_CLASS_SHIFT = 56
_FIRST_COMMON_CLASS = 4 * 13

# Number of colours per size band. The first band uses single-word signatures.
_COLOUR_COUNTS = [0, *(4**power for power in range(16))]


def split_words(line: Column) -> Column:
    """Split a line on ASCII whitespace, dropping empty strings. Assumes it has no line feeds."""
    # Fast path for most lines: splitting on a single literal character avoids the regex engine.
    needs_regex = reduce(or_, map(line.contains, "\t\v\f\r"))
    words = F.when(needs_regex, F.split(line, r"[\x20\x09-\x0D]")).otherwise(
        F.split(line, " ")
    )
    return F.array_remove(words, "")


def may_match(threshold: Fraction, bitmaps: list[str]) -> Column:
    """Check whether rows `a` and `b` with the same key pass length, positional and bitmap filters.

    Each bit that differs between the bitmaps implies a word that occurs in only one of the lines.
    """
    num, denom = threshold.as_integer_ratio()
    hamming = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in bitmaps)
    bitmap_filter = (
        f"({hamming}) * {denom + num}L <= (a.size + b.size) * {denom - num}L"
    )
    return F.expr(f"{bitmap_filter} AND b.size <= a.reach AND a.size <= b.reach")


@dataclass(frozen=True)
class PrefixScheme:
    """A similarity threshold and a global word ordering for prefix filtering.

    `classes` is a single row containing an array with the frequency class of each hash bucket.
    """

    ratio: Fraction
    classes: DataFrame

    @classmethod
    def counted(
        cls, texts: DataFrame, threshold: Fraction, weight: int = 1
    ) -> "PrefixScheme":
        """Build a scheme from word frequencies in `text`, counting each row `weight` times.

        Any word ordering finds every match, so inaccurate counts only affect performance. Words in
        the same hash bucket are counted together, keeping the table at 2 MB for any vocabulary.
        """
        lines = texts.select(F.explode(F.split("text", "\n")).alias("line"))
        words = lines.select(F.explode(split_words(F.col("line"))).alias("word"))
        freq_class = F.least(
            F.floor(4 * F.log2(F.count("*") * weight)), F.lit(127)
        ).cast("byte")
        buckets = (
            words.groupBy(_hash_bucket(F.col("word")).alias("slot"))
            .agg(freq_class.alias("level"))
            .toArrow()
        )
        classes = np.zeros(_HASH_BUCKETS, np.int8)
        classes[buckets["slot"].to_numpy()] = buckets["level"].to_numpy()
        lookup_table = pa.table(
            {"classes": pa.ListArray.from_arrays([0, _HASH_BUCKETS], classes)}
        )
        return cls(threshold, texts.sparkSession.createDataFrame(lookup_table))

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Return one row per line and signature (`key`), with the line's `size` and `BITMAPS`.

        `reach` combines the length and positional filters: it is the size of the largest line that
        can match if this signature is the first that the two share.
        """
        size, colours = F.col("size"), F.col("colours")
        line_cols = ["id", "line_no", "size", *BITMAPS]
        token_sets = self._token_sets(lines, BITMAPS)
        banded = token_sets.withColumn("colours", F.explode(self._bands(size)))
        prefixes = banded.select(
            *line_cols, "colours", self._prefix(colours).alias("prefix")
        )
        # At most `colours` shared words precede the first one that repeats a colour.
        max_size = self._reach(F.greatest(F.col("second.place") - colours, F.lit(0)))
        key = F.xxhash64(colours, "first.token", "second.token")
        return _pair_tokens_by_colour(prefixes).select(
            key.alias("key"), max_size.alias("reach"), *line_cols
        )

    def screen(self, lines: DataFrame) -> DataFrame:
        """Prefilter lines, returning a row per rare prefix word on which a pair passes the filters.

        The schema matches `signatures`. Pairs of long lines and pairs sharing only common words are
        not joined here. Each line that could be in such a pair gets a sentinel row with a negative
        `reach`, marking it as needing full signatures.
        """
        entries = self._prefix_entries(lines)
        is_other_line = F.expr("a.id != b.id OR a.line_no != b.line_no")
        condition = may_match(self.ratio, _PREFILTER_BITMAPS) & is_other_line | F.expr(
            "a.reach < 0"
        )
        # This is a self-join, so Spark tokenizes the lines and shuffles the entries only once.
        left = entries.alias("a")
        right = entries.alias("b").hint("merge")
        candidates = left.join(right, F.expr("a.key = b.key") & condition, "semi")
        unused_bitmaps = BITMAPS[len(_PREFILTER_BITMAPS) :]
        return candidates.withColumns(
            dict.fromkeys(unused_bitmaps, F.lit(0).cast("long"))
        )

    def _prefix_entries(self, lines: DataFrame) -> DataFrame:
        """Emit a row per rare prefix word and a uniquely keyed sentinel if signatures are needed."""
        size = F.col("size")
        position = F.col("place")
        token = F.col("token")
        slack = self._spare_words(size)
        size_limit = (
            ceil(_PREFILTER_SLACK_WORDS / (1 - self.ratio))
            if self.ratio < 1
            else _MAX_SIZE
        )
        first_common = _FIRST_COMMON_CLASS << _CLASS_SHIFT

        # Repeat the last (most frequent) prefix token as a sentinel for the whole line.
        entry_tokens = F.array_append(
            self._prefix(0), F.get("tokens", slack.cast("int"))
        )
        is_word = position <= slack
        max_size = F.least(self._reach(position), F.when(size > size_limit, size_limit))
        usable = (token < first_common) & (max_size >= size - slack)
        return (
            self._token_sets(lines, _PREFILTER_BITMAPS)
            .select("*", F.posexplode(entry_tokens).alias("place", "token"))
            .filter(
                F.when(is_word, usable).otherwise(
                    (token >= first_common) | (size > size_limit)
                )
            )
            .select(
                F.when(is_word, token)
                .otherwise(F.xxhash64("id", "line_no"))
                .alias("key"),
                F.when(is_word, max_size).otherwise(-1).alias("reach"),
                *("id", "line_no", "size", *_PREFILTER_BITMAPS),
            )
        )

    def _token_sets(self, lines: DataFrame, bitmaps: list[str]) -> DataFrame:
        """Return each line's distinct `tokens` (rarest first), their count `size`, and bitmaps."""
        # Referencing `words` and `classes` only once keeps Spark from copying the table per row.
        return (
            lines.select("id", "line_no", split_words(F.col("line")).alias("words"))
            .withColumn("classes", self.classes.scalar())
            .select(
                "id", "line_no", F.transform("words", _encode_token).alias("tokens")
            )
            .withColumn("tokens", F.sort_array(F.array_distinct("tokens")))
            .withColumn("size", F.size("tokens").cast("long"))
            .withColumns(
                {
                    name: _parity_bitmap_word(word, len(bitmaps))
                    for word, name in enumerate(bitmaps)
                }
            )
        )

    def _spare_words(self, size: Column) -> Column:
        """Return the maximum number of a line's words that a matching line may omit."""
        num, denom = self.ratio.as_integer_ratio()
        return _int_divide(size * (denom - num), denom)

    def _prefix(self, extra_tokens: Column | int) -> Column:
        """Return the prefix in which any matching line shares more than `extra_tokens` tokens."""
        length = self._spare_words(F.col("size")) + extra_tokens + 1
        return F.slice("tokens", 1, length.cast("int"))

    def _reach(self, missing_count: Column) -> Column:
        """Return the maximum size of a match that omits `missing_count` of this line's words."""
        num, denom = self.ratio.as_integer_ratio()
        return _int_divide(
            (F.col("size") - missing_count) * (denom + num), num
        ) - F.col("size")

    def _most_colours(self, size: Column) -> Column:
        """Return the maximum colour count: below the required overlap, so 0 if that is one word."""
        slack = self._spare_words(size)
        return F.least(F.greatest(slack, F.lit(1)), size - slack - 1)

    def _bands(self, size: Column) -> Column:
        """Return the colour counts for a line's size band and the bands of its smaller matches."""
        lower, upper = map(self._most_colours, (size - self._spare_words(size), size))
        return F.filter(
            F.lit(_COLOUR_COUNTS).cast("array<long>"),
            lambda colours: (colours <= upper)
            & (lower < F.greatest(4 * colours, F.lit(1))),
        )


def _pair_tokens_by_colour(prefixes: DataFrame) -> DataFrame:
    """Return one row per pair of same-colour tokens (`first`, `second`) in each `prefix`.

    When `colours` is 0, each token is paired with itself.
    """
    colours = F.col("colours")
    passthrough_cols = prefixes.drop("prefix").columns

    def with_colour(token: Column, position: Column) -> Column:
        colour = F.when(colours > 0, F.shiftright(token, 8) % colours).otherwise(
            position
        )
        return F.struct(
            colour.alias("colour"), position.alias("place"), token.alias("token")
        )

    def is_boundary(index: Column) -> Column:
        return ~F.get("prefix", index - 1).colour.eqNullSafe(
            F.get("prefix", index).colour
        )

    def slice_group(start: Column, index: Column) -> Column:
        return F.slice("prefix", start + 1, F.get("edges", index + 1) - start)

    first_tokens = F.slice("run", 1, F.when(colours > 0, F.col("before")).otherwise(1))
    return (
        prefixes.withColumn("prefix", F.sort_array(F.transform("prefix", with_colour)))
        .withColumn(
            "edges", F.filter(F.sequence(F.lit(0), F.size("prefix")), is_boundary)
        )
        .select(
            *passthrough_cols, F.explode(F.transform("edges", slice_group)).alias("run")
        )
        .select("*", F.posexplode("run").alias("before", "second"))
        .select(*passthrough_cols, "second", F.explode(first_tokens).alias("first"))
    )


def _hash_bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(_HASH_BUCKETS - 1)


def _encode_token(word: Column) -> Column:
    # Spark sorts an array much faster when its elements are non-nullable.
    freq_class = F.coalesce(F.col("classes")[_hash_bucket(word)].cast("long"), F.lit(0))
    return F.shiftleft(freq_class, _CLASS_SHIFT).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(word), 8)
    )


def _parity_bitmap_word(word: int, width: int) -> Column:
    """Compute one of the `width` words of the `tokens` parity bitmap. `width` is a power of 2."""

    def flip_bit(acc: Column, token: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), token.bitwiseAND(63).cast("int")
        )
        in_word = token.bitwiseAND((width - 1) << 6) == word << 6
        return F.when(in_word, acc.bitwiseXOR(bit)).otherwise(acc)

    return F.aggregate("tokens", F.lit(0).cast("long"), flip_bit)


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
