"""Groups of spelling variants: words within one edit of each other, found by variable-length grams.

A gram starts at every character of a word and is as short as it can be: it grows only while
many words share it. One edit changes only the grams that cover its place, so two near words
share all others. Each word therefore looks up its rarest grams only, one more than an edit can
change, at their distance from the start or the end of the word, and what it finds is verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Occurrences of words that a task gathers before it passes them on.
HELD_WORDS = 300_000
#: Characters of the shortest and longest grams.
SHORTEST, LONGEST = 2, 5
#: Grams of one length that the dictionary of frequent grams holds at most.
FREQUENT_GRAMS = 60_000
#: Words of one list that are compared in one task.
LIST_PART = 2_000
#: Follows the last character of a word.
END = "\0"

_OTHER_CHARACTERS = re.compile(rb"[\xc2\xc4-\xf4][\x80-\xbf]+")
_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF as UTF-8, with A-Z in lower case."""
    return _OTHER_CHARACTERS.sub(b" ", text.encode().lower()).translate(_LETTERS).split()


def count_words(documents: DataFrame, min_chars: int, slip: int) -> DataFrame:
    """`word` and its occurrences `n` in all of `documents` (doc_id, text).

    Where `slip` divides the CRC-32 of `<doc_id>:<run>`, the run loses one character, as if
    mistyped. Shorter words than `min_chars` are left out; a null text has no words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = letter_runs(text or "")
                found.update(runs)
                start = zlib.crc32(f"{doc_id}:".encode())
                slipped = {run for run in set(runs) if len(run) >= min_chars and zlib.crc32(run, start) % slip == 0}
                for run, n in Counter(filter(slipped.__contains__, runs)).items() if slipped else ():
                    word = run.decode()
                    at = zlib.crc32(run, start) % len(word)
                    found[run] -= n
                    found[(word[:at] + word[at + 1:]).encode()] += n
                if len(found) > HELD_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[bytes]) -> pd.DataFrame:
        rows = [(word, n) for word, n in ((run.decode(), n) for run, n in found.items() if n) if len(word) >= min_chars]
        return pd.DataFrame(rows, columns=["word", "n"])

    keyed = documents.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    return keyed.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each character: as long as its beginning is frequent, up to `longest`."""
    ended, grams = word + END * longest, []
    for start in range(len(word)):
        end = start + SHORTEST
        while end - start < longest and ended[start:end] in frequent:
            end += 1
        grams.append(ended[start:end])
    return grams


def affected_grams(grams: list[str]) -> int:
    """The most grams that one edit can change: those over one place of the word or its end."""
    over = [0] * (len(grams) + 1)
    for start, gram in enumerate(grams):
        for place in range(start, min(start + len(gram), len(over))):
            over[place] += 1
    return max(over)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The grams that many words have, with their numbers.

    At most FREQUENT_GRAMS of each length are more frequent than the limit, which grows with
    the words, so the dictionary that goes to every task is bounded.
    """
    total = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0))).first()[0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in batch["word"]:
                ended = word + END * longest
                for size in range(SHORTEST, longest + 1):
                    found.update(ended[at:at + size] for at in range(len(word)))
            yield pd.DataFrame(list(found.items()), columns=["gram", "n"])

    counts = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in counts.filter(F.col("n") > max(8, total // FREQUENT_GRAMS)).collect()}


def near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """`word`, `near` and `near_n` for all pairs of `words` (word, n) that one inserted, deleted
    or replaced character tells apart, both ways round.

    Every word has at least `min_chars` characters, and 3 or more.
    """
    longest = min(LONGEST, min_chars - 1)
    if longest < SHORTEST:
        raise ValueError("words need 3 characters or more")
    frequent = frequent_grams(words, longest)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams = variable_grams(word, frequent, longest)
                rarest = sorted(range(len(grams)), key=lambda at: (frequent.get(grams[at], 0), grams[at], at))
                for at in rarest[:affected_grams(grams) + 1]:
                    rows += (word, n, grams[at], at), (word, n, grams[at], at - len(word))
            yield pd.DataFrame(rows, columns=["word", "n", "gram", "at"])

    found = words.select("word", "n").mapInPandas(look_up, "word string, n long, gram string, at int")
    entries = stored(found.select("word", "n", F.xxhash64("gram", "at").alias("list")))
    # Long lists are split: a word stands in one part and meets the words of every part.
    parts = (entries.groupBy("list").count().filter(F.col("count") > LIST_PART)
             .select("list", F.ceil(F.col("count") / LIST_PART).cast("int").alias("parts")))
    placed = entries.join(parts, "list", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = placed.select("list", F.pmod(F.hash("word"), "parts").alias("part"), "word", "n")
    others = placed.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = members.join(others, ["list", "part"]).filter(
        (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """`word` and the last of the forms that follow it in `forms` (word, form), without cycles.

    Every round doubles the steps that a word looks ahead.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if ahead.filter("next IS NOT NULL").isEmpty():
            return ahead.drop("next")
        ahead = ahead.drop("next")


def spelling_variants(documents: DataFrame, min_chars: int = 6, min_n: int = 5, times: int = 5,
                      slip: int = 199) -> DataFrame:
    """Every word of `documents` (doc_id, text) with the more usual word it may be a variant of.

    Result: word, form, root, n, n_near, form_n. Words have `min_chars` characters and `min_n`
    occurrences or more; see `count_words` for what a word is. `form` is the most frequent word
    within one edit (ties: the first in code-point order) if it is at least `times` as frequent,
    and `root` the last form reached from there, or the word itself. Repeated documents count
    as often as they occur.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(count_words(documents, min_chars, slip).filter(F.col("n") >= min_n))
    near = near_words(words, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    linked = stored(words.join(near, "word", "left").withColumn("is_form", -F.col("most.less") >= times * F.col("n")).select(
        "word", F.when(F.col("is_form"), F.col("most.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("is_form"), -F.col("most.less")).alias("form_n")))
    return (linked.join(roots(linked.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
