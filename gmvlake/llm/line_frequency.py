"""Text rules, and boilerplate lines found by how many documents of a host share them.

Counters come from each text alone. Lines are then normalised (lower case, digits
alike, outer white space dropped) and hashed, and the distinct texts of a host that have a line are
counted. Lines in a fixed number of them are boilerplate, however large the host is; they are
taken out of the text, and a document that is mostly boilerplate is rejected. Exact copies of a text count once, so a copied page does not turn its
own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gmvlake.llm.tables import broadcast_if_small, written

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition is counted.
WINDOW = 8


def _without(column: str, characters: str):
    return F.char_length(F.translate(column, characters, ""))


def _lines(column: str):
    """Lines of a text that have a word."""
    return F.filter(F.split(column, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")


def _words(text):
    return F.filter(F.split(text, f"[{_SPACES}]+"), lambda word: word != "")


def _pairs(column: str, distance: int):
    """Hashes of each element with the one ``distance`` places on; the last ones have none."""
    rest = F.slice(column, distance + 1, F.greatest(F.size(column) - distance, F.lit(0)))
    return F.zip_with(F.slice(column, 1, F.size(rest)), rest, lambda a, b: F.xxhash64(a, b))


def text_counters(documents: DataFrame, *others: str) -> DataFrame:
    """Counters of each text, from its own characters, lines and words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, how many of
    ``#*$%&|<>``; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words in
    8-word windows found at least twice in the text. A null text is empty. Columns named
    in ``others`` are passed on.
    """
    rows = documents.select("doc_id", *others, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", *others, (F.char_length("text") - _without("text", _SYMBOLS)).alias("n_symbols"), _without("text", _SPACES).alias("word_chars"),
                       _lines("text").alias("lines"), F.transform(_words(F.col("text")), lambda word: F.xxhash64(word)).alias("h1"))
    rows = rows.withColumns({"n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_words": F.size("h1")}).drop("lines")
    for distance in (1, 2, 4):
        rows = rows.withColumn(f"h{2 * distance}", _pairs(f"h{distance}", distance)).drop(f"h{distance}")
    # Only texts with a repeated window need its places.
    rows = rows.withColumn("places", F.when(F.size(F.array_distinct("h8")) < F.size("h8"), F.array_sort(
        F.transform("h8", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("h8")
    twice = F.expr("""filter(transform(places, (x, k) ->
        if(x.h = try_element_at(places, k + 2).h or (k > 0 and x.h = places[greatest(k - 1, 0)].h), x.i, null)), i -> i is not null)""")
    covered = F.expr(f"""aggregate(array_sort(twice), named_struct('last', -{WINDOW}, 'n', 0L),
        (done, i) -> named_struct('last', i, 'n', done.n + least({WINDOW}, i - done.last)), done -> done.n)""")
    return (rows.withColumn("twice", twice).withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))
            .select("doc_id", *(F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), *others))


def _remaining(text: str, gone: str):
    """A text without the lines at the places in ``gone``."""
    places = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    # The outer array holds the split text once for all of its lines.
    return F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(places(lines), lambda i: F.get(lines, i)), "\n"))[0]


def judged(documents: DataFrame, host: str = "source", least_documents: int = 10, least_left: float = 0.3) -> DataFrame:
    """Counters, verdict and remaining text for every document.

    A line is boilerplate if at least ``least_documents`` distinct texts of its host have it.
    Documents fail the base rules (``base_failed``) with fewer than 20 words or over 30 % repeated words; ``kept`` also asks that boilerplate leaves
    ``least_left`` of the words. ``n_line_words`` counts the words removed with such lines, and
    ``text_left`` is the text without them.

    Null texts are empty, a null host is a host of its own, and rows with one
    ``doc_id`` must hold one text. Other columns are ignored.
    """
    rows = documents.where("text is not null").select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), "text")
    normal = F.regexp_replace(F.lower(F.btrim("line", F.lit(_SPACES))), "[0-9]+", "0")
    lines = (rows.select("doc_id", "host", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .where(F.btrim("line", F.lit(_SPACES)) != "")
             .select("doc_id", "host", "copy", "at", F.xxhash64(normal).alias("line"), F.size(_words(F.col("line"))).alias("words")))
    common = written(lines.groupBy("host", "line").agg(F.count_distinct("copy").alias("n"))
                     .where(F.col("n") >= least_documents).select("host", "line"), "common-lines")
    gone = written(lines.join(broadcast_if_small(common), ["host", "line"], "left_semi")
                   .groupBy("doc_id", "at").agg(F.max("words").alias("words"))
                   .groupBy("doc_id").agg(F.sum("words").alias("n_line_words"), F.collect_list("at").alias("gone")), "boilerplate")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counters = text_counters(documents.withColumn("text_left", F.col("text")), "text_left")
    return (counters.join(broadcast_if_small(gone), "doc_id", "left")
            .withColumn("text_left", F.when(F.col("gone").isNull(), F.col("text_left")).otherwise(_remaining("text_left", "gone"))).drop("gone")
            .withColumn("n_line_words", F.coalesce("n_line_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_line_words") >= least_left * F.col("n_words"))))
