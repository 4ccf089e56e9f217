"""Finding passwords, keys and tokens in texts.

Some secrets have a known shape: a value assigned to a telling name, an access key, a long hexadecimal
number. Others look like nothing but noise. Those are found by their novelty: every long string that
follows a sensitive word is compressed together with the text around it, against a dictionary of the
corpus's own identifiers. Names and words cost a few bytes because they are known; a random key costs
as many bytes as it has characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.storage import stored
from vellum.llm.words import fold_texts, map_texts, split_words

#: Secrets of known shape, the part that must be long, and its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
NOVEL = "novel"
KINDS = (*KNOWN, NOVEL)
#: Words that a secret tends to follow.
SENSITIVE = r"pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|private|account|signing|encryption|ssh)[ _-]?key|credential|bearer|auth|signature|session"
#: Texts without a match hold no secret of any kind.
WORTH_A_LOOK = rf"(?i:{SENSITIVE}|apikey)|AKIA|[0-9a-f]{{24}}"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~.-]{16,}")
#: Strings without a digit or a capital inside are words of some language.
NOT_A_WORD = re.compile(r"[0-9]|[a-z][A-Z]")
#: Characters before a candidate in which a sensitive word counts, and those on either side that are compressed with it.
REACH, SURROUNDINGS = 40, 200
#: Bytes that a candidate adds for each of its characters, from which it is noise.
NOVELTY = 0.85
#: Identifiers in the dictionary that come from the corpus: its commonest ones.
DICTIONARY_WORDS = 8192
#: Parts of names in program code and settings, known whatever the corpus holds.
CODE_WORDS = """
access account address admin application argument array async attribute auth authentication authorization base bearer
boolean buffer byte cache callback certificate change class client cloud column config configuration connection
constant container content context controller cookie count create credential current database date debug default
delete deploy description device document domain email enable encode encryption endpoint engine entity environment
error event example exception execute expire export factory false field file filter folder format function generate
group handler hash header host http https identifier import index input instance integer interface item json library
limit link list listener local location login logout manager memory message method middleware model module name
network node null number object option order output package page parameter parse password path permission placeholder
plugin policy port private process profile project property protocol provider proxy public query read refresh register
remote repository request required reset resource response result return role root route sample schema secret security
select server service session setting signature size source start state static status storage string system table
target template test text thread time timeout token true type update upload user username utility validate value
variable version view void window worker write your
""".split()


class Secret(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text, and the bytes that each adds when compressed (novel ones only)."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


class Novelty:
    """Measures how many bytes a string adds to what is known."""

    def __init__(self, identifiers: list[str]):
        self.identifiers = identifiers
        words = [form for word in CODE_WORDS for form in (word.upper(), word.title(), word)] + identifiers[::-1]
        known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # This strategy stores what matches nothing as it is, so sizes count unknown characters.
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, window_log=20, hash_log=17, write_content_size=False
        )
        self.compressor = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def __reduce__(self):
        return Novelty, (self.identifiers,)

    def size(self, text: str) -> int:
        # Without the blanks, a text that hardly shrinks would be stored as it is, and sizes would jump.
        return len(self.compressor.compress(text.encode() + b" " * 256))

    def __call__(self, text: str, start: int, end: int) -> float:
        """The marginal compressed bytes of ``text[start:end]`` among its surroundings, for each character."""
        before, after = text[max(0, start - SURROUNDINGS) : start], text[end : end + SURROUNDINGS]
        return (self.size(before + after + text[start:end]) - self.size(before + after)) / (end - start)


def known_secrets(text: str) -> list[Secret]:
    """Secrets of known shape."""
    return [
        Secret(kind, *found.span())
        for kind, (pattern, part, least) in KNOWN.items()
        for found in pattern.finditer(text)
        if len(found[part]) >= least
    ]


def novel_secrets(text: str, novelty: Novelty, known: list[Secret]) -> Iterator[Secret]:
    """Strings after a sensitive word that nothing explains, apart from those that are ``known``."""
    ends = [found.end() for found in re.finditer(SENSITIVE, text, re.IGNORECASE)]
    taken = sorted((secret.start, secret.end) for secret in known)
    word = span = 0
    for found in CANDIDATE.finditer(text) if ends else ():
        start, end = found.start(), found.start() + len(found[0].rstrip("."))
        while word + 1 < len(ends) and ends[word + 1] <= start:
            word += 1
        while span < len(taken) and taken[span][1] <= start:
            span += 1
        apart = span == len(taken) or taken[span][0] >= end
        if 0 <= start - ends[word] <= REACH and apart and NOT_A_WORD.search(found[0]) and (added := novelty(text, start, end)) >= NOVELTY:
            yield Secret(NOVEL, start, end, added)


def secrets_of(text: str, novelty: Novelty) -> list[Secret]:
    """All secrets of a text in order."""
    known = known_secrets(text)
    return sorted([*known, *novel_secrets(text, novelty, known)], key=lambda s: (s.start, KINDS.index(s.kind)))


def common_identifiers(docs: DataFrame, text: str = "text", limit: int = DICTIONARY_WORDS) -> list[str]:
    """The ``limit`` commonest parts of names and words in all texts, commonest first.

    A name falls into its parts where it changes case and at digits and marks, which belong to no part.
    """

    def count(slices: Iterator[pa.Array]) -> pa.RecordBatch:
        counts = pa.table({"part": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for words in map(split_words, slices):
            often = np.bincount(words.codes, minlength=len(words.vocabulary))
            parts = pc.split_pattern_regex(pc.replace_substring_regex(words.vocabulary, r"(\p{Ll})(\p{Lu})", r"\1 \2"), r"\PL+")
            new = pa.table({"part": parts.flatten(), "n": np.repeat(often, pc.list_value_length(parts).to_numpy(zero_copy_only=False))})
            new = new.filter(pc.greater(pc.utf8_length(new["part"]), 3))
            counts = pa.concat_tables([counts, new]).group_by("part").aggregate([("n", "sum")]).rename_columns(["part", "n"])
        return counts.combine_chunks().to_batches()[0] if len(counts) else pa.RecordBatch.from_pylist([], counts.schema)

    totals = fold_texts(docs, count, "part string, n long", text).groupBy("part").agg(F.sum("n").alias("n"))
    # Stored first, so that the best of every partition meet in a task and only the chosen ones reach the driver.
    return [r.part for r in stored(totals.orderBy(F.desc("n"), "part").limit(limit)).orderBy(F.desc("n"), "part").collect()]


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with its ``secrets``: kind, first character, end (exclusive) and novelty, in order.

    Whole texts are searched; positions count code points. A null or empty text has no secrets. Repeated
    rows give repeated results, and an empty table an empty one.
    """
    novelty = Novelty(common_identifiers(docs, text))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))

    def search(texts: pa.Array) -> list[pa.Array]:
        found: list[list[dict]] = [[]] * len(texts)
        for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, WORTH_A_LOOK), False).to_numpy(zero_copy_only=False)):
            found[i] = [secret._asdict() for secret in secrets_of(texts[int(i)].as_py(), novelty)]
        return [pa.array(found, spans)]

    return map_texts(docs, keep, search, "secrets array<struct<kind: string, start: long, end: long, novelty: double>>", text)


def written(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
