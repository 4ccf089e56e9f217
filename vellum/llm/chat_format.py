"""Turning plain transcripts into chat turns with roles.

Speaker markers such as ``User:`` come in many styles and are often missing, so roles are recovered
by a hidden Markov model. Its states say who speaks and whether a line opens a turn; each line shows a
marker or none, a length and whether it asks something. The likeliest sequence of states (Viterbi)
gives the turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.words import map_texts

ROLES = ("system", "user", "assistant")
#: Names in front of a line that tell who speaks.
MARKERS = {
    "system": "system", "instruction": "system", "instructions": "system",
    "user": "user", "human": "user", "customer": "user", "question": "user", "q": "user", "me": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "model": "assistant", "answer": "assistant", "a": "assistant",
}
MARKER = re.compile(r"\s*[#*\[<(]*\s*([A-Za-z]+)\s*[\])>*]*\s*:[*]*[ \t]*")
#: Chances that the first line of a turn has its speaker's marker, has none, or has that of another.
OPENING = (0.8, 0.19, 0.005)
#: Chance that a later line seems to have some marker.
STRAY_MARKER = 0.01
LENGTHS = (20, 80, 200)
START, END = "<|im_start|>", "<|im_end|>"


class RoleModel(NamedTuple):
    """Log-chances; states are the roles' opening lines, then their later lines."""

    first: np.ndarray
    moves: np.ndarray
    looks: np.ndarray  # state by look of a line

    def roles(self, lines: list[str]) -> list[int]:
        """The likeliest state of every line."""
        n, shown = len(ROLES), np.array([self.looks[:, look_of(line)] + marker_chances(marked_role(line)) for line in lines])
        best, back = self.first + shown[0], []
        for seen in shown[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + seen
        path = [int(best.argmax())]
        for came_from in reversed(back):
            path.append(int(came_from[path[-1]]))
        return path[::-1]


def marked_role(line: str) -> int | None:
    """The role that a line's marker names, if it has one."""
    found = MARKER.match(line)
    role = MARKERS.get(found[1].lower()) if found else None
    return ROLES.index(role) if role else None


def marker_chances(role: int | None) -> np.ndarray:
    """The log-chance of seeing this marker in every state."""
    right, missing, wrong = OPENING
    opening = np.full(len(ROLES), missing if role is None else wrong)
    if role is not None:
        opening[role] = right
    later = np.full(len(ROLES), 1 - STRAY_MARKER if role is None else STRAY_MARKER / len(ROLES))
    return np.log(np.concatenate([opening, later]))


def look_of(line: str) -> int:
    """The length class of a line without its marker, and whether it ends in a question mark."""
    found = MARKER.match(line) if marked_role(line) is not None else None
    text = line[found.end() :] if found else line
    return 2 * sum(len(text) >= n for n in LENGTHS) + text.rstrip(" ").endswith("?")


def look_column(line: Column) -> Column:
    """``look_of`` for lines that have no marker."""
    size = sum(((F.length(line) >= n).cast("int") for n in LENGTHS), F.lit(0))
    return 2 * size + F.rtrim(line).endswith("?").cast("int")


def fit_roles(turns: DataFrame) -> RoleModel:
    """A model from all ``turns`` (``conv_id, turn, role, text``) with a known role, each count raised by one."""
    known = turns.filter(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    before = known.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    steps = known.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect()
    lines = known.select("role", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    shown = lines.groupBy("role", (F.col("at") > 0).alias("later"), look_column(F.col("line")).alias("look")).count().collect()

    n, share = len(ROLES), lambda counts: counts / counts.sum(axis=-1, keepdims=True)
    first, follows, looks = np.ones(n), np.ones((n, n)), np.ones((2 * n, 2 * len(LENGTHS) + 2))
    for before_, role, count in steps:
        (first if before_ is None else follows[ROLES.index(before_)])[ROLES.index(role)] += count
    for role, later, look, count in shown:
        looks[ROLES.index(role) + n * later, look] += count
    # A role's turns end as often as it has opening lines among all its lines.
    ends = looks[:n].sum(axis=1) / (looks[:n].sum(axis=1) + looks[n:].sum(axis=1))
    moves = np.hstack([share(follows) * ends[:, None], np.diag(1 - ends)])
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(np.concatenate([share(first), np.zeros(n)])), np.log(np.vstack([moves, moves])), np.log(share(looks)))


def parse_transcript(model: RoleModel, text: str | None) -> list[dict]:
    """The turns of a transcript: role and text without the marker."""
    turns: list[dict] = []
    lines = (text or "").split("\n")
    for line, state in zip(lines, model.roles(lines) if text else []):
        role = ROLES[state % len(ROLES)]
        if state < len(ROLES):
            turns.append({"role": role, "text": [line[MARKER.match(line).end() :] if marked_role(line) is not None else line]})
        else:
            turns[-1]["text"].append(line)
    return [turn | {"text": "\n".join(turn["text"])} for turn in turns]


def render(turns: list[dict]) -> str:
    """Turns in canonical form."""
    return "".join(f"{START}{turn['role']}\n{turn['text']}{END}\n" for turn in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every transcript (``text``) with its ``turns`` and the rendered ``chat``.

    A null or empty transcript has no turns. Repeated rows give repeated results.
    """
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(texts: pa.Array) -> list[pa.Array]:
        parsed = [parse_transcript(model, text) for text in texts.to_pylist()]
        return [pa.array(parsed, turn), pa.array(map(render, parsed), pa.string())]

    return map_texts(transcripts, keep, parse, "turns array<struct<role: string, text: string>>, chat string")
