"""Quality rules for documents, in DataFrame operations only.

Fixed rules reject texts that are too short or repeat themselves.  The others
are judged by how far their make-up diverges from ordinary prose: the
Jensen-Shannon distance between the document's histogram and each language's
reference, once over character classes and once over common words.  A document
needs to be near one language only, so texts in several languages pass.
Histograms of short texts say little, so each comparison has a minimum length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import SPACE, whole_text

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Share of each character class in ordinary prose:
# lower-case letters, upper-case letters, digits, white space, all others.
CHARACTER_SHARES = {
    "en": (0.775, 0.025, 0.005, 0.170, 0.025),
    "de": (0.780, 0.050, 0.005, 0.140, 0.025),
    "fr": (0.775, 0.025, 0.005, 0.165, 0.030),
    "es": (0.780, 0.025, 0.005, 0.165, 0.025),
}
# Share of all words that the commonest words of each language make up.  Prose in a language that is not listed
# is taken for a list of words from 90 words on.
WORD_SHARES = {
    "en": {"the": 0.060, "of": 0.032, "and": 0.028, "to": 0.026, "a": 0.022, "in": 0.021, "is": 0.011, "that": 0.010},
    "de": {"der": 0.034, "die": 0.033, "und": 0.029, "in": 0.017, "den": 0.012, "das": 0.011, "zu": 0.010, "von": 0.010},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.026, "et": 0.024, "les": 0.020, "des": 0.018, "en": 0.015, "un": 0.012},
    "es": {"de": 0.060, "la": 0.040, "que": 0.031, "el": 0.030, "en": 0.027, "y": 0.026, "los": 0.016, "a": 0.020},
    "it": {"di": 0.035, "e": 0.030, "che": 0.023, "la": 0.021, "il": 0.020, "un": 0.015, "a": 0.015, "in": 0.014,
           "per": 0.012, "non": 0.012},
    "pt": {"de": 0.045, "a": 0.033, "o": 0.030, "e": 0.030, "que": 0.027, "do": 0.017, "da": 0.016, "em": 0.014},
    "nl": {"de": 0.050, "van": 0.026, "het": 0.025, "een": 0.024, "en": 0.023, "in": 0.019, "is": 0.012, "dat": 0.012},
    "pl": {"w": 0.030, "i": 0.028, "na": 0.018, "z": 0.018, "się": 0.018, "nie": 0.017, "do": 0.012, "to": 0.011,
           "że": 0.011},
    "ru": {"и": 0.038, "в": 0.031, "не": 0.018, "на": 0.017, "что": 0.013, "я": 0.012, "с": 0.012, "он": 0.011,
           "как": 0.008},
}
MIN_CHARS_COMPARED = 400
MIN_WORDS_COMPARED = 90
MAX_CHARACTER_DISTANCE = 0.25
# A text without any common word is 0.288 away from the nearest reference.
MAX_WORD_DISTANCE = 0.265


def divergence(shares: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of a histogram from a reference."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    pairs = [(p, F.lit(float(q))) for p, q in zip(shares, reference)]
    total = reduce(lambda x, y: x + y, [term(p, q) + term(q, p) for p, q in pairs])
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _named(value: Column, use) -> Column:
    """``use`` of a value that is computed once, as higher-order functions allow."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words inside a window of five words that occurs at least twice.

    Windows are compared by 64-bit hashes.  Texts in which no window occurs
    twice, the common case, are told by a set; the others sort their windows.
    """
    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def repeats(sorted_: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return (F.coalesce(F.get(sorted_, i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get(sorted_, i + 1)["h"] == x["h"], F.lit(False)))
        return F.array_sort(F.transform(F.filter(sorted_, twin), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.coalesce(F.least(F.get(starts, i + 1) - x, F.lit(WINDOW)),
                                                            F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda n, x: n + x)

    def count(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(
            _named(_named(ordered, repeats), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _named(_named(hashes, windows), count)).otherwise(0).cast("long")


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measures(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs`` as they were) with the counts that the rules use."""
    text = F.col("body")
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, SPACE, "") != "")
    common = sorted({w for shares in WORD_SHARES.values() for w in shares})
    found = (docs.select(F.struct(*docs.columns).alias("row"), whole_text("text").alias("body"))
             .select("row", "body",
                     F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
                     F.length(text).alias("n_chars"),
                     _removed(text, r"\p{Ll}+").alias("n_lower"), _removed(text, r"\p{Lu}+").alias("n_upper"),
                     _removed(text, r"\p{Nd}+").alias("n_digit"), _removed(text, SPACE).alias("n_space"),
                     (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
                     _named(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    # Common words, each between two spaces, so that they can be counted by replacing them.
    kept = F.filter(F.transform(F.col("words"), F.lower), lambda w: w.isin(common))
    return found.select(
        "row", "n_chars", "n_lower", "n_upper", "n_digit", "n_space",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("n_space")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.concat(F.lit(" "), F.array_join(kept, "  "), F.lit(" ")).alias("common"))


def judge(docs: DataFrame) -> DataFrame:
    """``row`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    character_distance, word_distance, base_failed and kept.

    Every row is judged, repeated rows alike; only the column text is read.
    Null and empty texts have no words and fail.  A distance is null for texts
    too short to compare, which then pass that comparison.
    """
    m = measures(docs)
    counts = [F.col(c) for c in ("n_lower", "n_upper", "n_digit", "n_space")]
    classes = [c / F.col("n_chars") for c in counts]
    classes.append((F.col("n_chars") - reduce(lambda x, y: x + y, counts)) / F.col("n_chars"))
    by_class = F.least(*[divergence(classes, ref) for ref in CHARACTER_SHARES.values()])

    def by_words(shares: dict[str, float]) -> Column:
        own = [((F.length("common") - F.length(F.replace(F.col("common"), F.lit(f" {w} "), F.lit(""))))
                / F.lit(len(w) + 2) / F.col("n_words")) for w in shares]
        rest = reduce(lambda x, y: x - y, own, F.lit(1.0))
        # The shares are bound to an array once; each is used several times.
        return _named(F.array(*own, rest), lambda p: divergence(
            [F.greatest(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(shares) + 1)],
            [*shares.values(), 1 - sum(shares.values())]))

    def nearest(languages: list[dict[str, float]], so_far: Column) -> Column:
        """The distance from the first language that is near enough, or from the nearest of all."""
        if not languages:
            return so_far
        return _named(F.least(so_far, by_words(languages[0])), lambda d: F.when(
            d <= MAX_WORD_DISTANCE, d).otherwise(nearest(languages[1:], d)))

    near = nearest(list(WORD_SHARES.values()), F.lit(1.0))
    out = m.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("n_chars") >= MIN_CHARS_COMPARED, by_class).alias("character_distance"),
        F.when(F.col("n_words") >= MIN_WORDS_COMPARED, near).alias("word_distance"),
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))
    natural = ((F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
               & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return out.withColumn("kept", ~F.col("base_failed") & natural)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, all columns as they were."""
    # Spark would move the filter below the counts and compute them anew in it.  It
    # moves no filter below a column that depends on the order of rows, such as ``nth``.
    judged = judge(docs).select("row", "kept", F.monotonically_increasing_id().alias("nth"))
    return judged.where("kept and nth >= 0").select("row.*")
