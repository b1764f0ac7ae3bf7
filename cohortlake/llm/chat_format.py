"""Training text from chat logs.

A chat service logs events, not messages: text streamed in deltas, edits, and answers
generated anew. Logs are partitioned by conversation and sorted by sequence; one pass
folds the events of each message into its final text and renders it in a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A conversation longer than this is rendered as several consecutive parts.
PART_CHARS = 1 << 20

NO_ID = -(1 << 63)
CONTROL = re.compile(r"\\*</?turn")
ESCAPED = re.compile(r"\\(\\*</?turn)")
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)

RENDERED = "conv_id long, part int, text string, loss array<struct<start: int, end: int>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """``text`` with one more backslash before every turn mark in it."""
    return CONTROL.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str, str]]:
    """(conversation, role, final text) of each message, from events in order."""
    current, role, pieces = None, "", []
    for batch in batches:
        for conv_id, message, event, by, text in zip(
                batch["conv_id"], batch["message"], batch["event"], batch["role"], batch["text"]):
            if current != (conv_id, message):
                if current:
                    yield current[0], role, "".join(pieces)
                current, role, pieces = (conv_id, message), "", []
            role = by or role
            if event != "delta":  # an edit brings a new text, a regeneration starts an empty one
                pieces = []
            if text and event != "regenerate":
                pieces.append(text)
    if current:
        yield current[0], role, "".join(pieces)


def _render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "part", "text", "loss"]
    ready, ready_chars = [], 0
    current, part, texts, loss, size = None, 0, [], [], 0
    for conv_id, role, text in _messages(batches):
        if current is not None and (conv_id != current or size >= PART_CHARS):
            ready.append((current, part, "".join(texts), loss))
            ready_chars += size
            part = part + 1 if conv_id == current else 0
            texts, loss, size = [], [], 0
            if ready_chars >= PART_CHARS:
                yield pd.DataFrame(ready, columns=columns)
                ready, ready_chars = [], 0
        current = conv_id
        head, body = f"<turn {quote(role)}>\n", escape(text)
        if role == "assistant":
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        texts.append(f"{head}{body}\n</turn>\n")
        size += len(texts[-1])
    if current is not None:
        ready.append((current, part, "".join(texts), loss))
        yield pd.DataFrame(ready, columns=columns)


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations: conv_id, part, text, and ``loss``, the spans of ``text``
    that hold assistants' messages, for a training loss.

    ``events`` has conv_id, message (place in the conversation), seq (order within the
    message), event, role and text. A ``delta`` adds text, an ``edit`` replaces it and a
    ``regenerate`` discards it; null text adds nothing. A message has the last role given,
    or an empty one. Turn marks inside texts are escaped reversibly. Conversations over
    about a million characters come in several parts, so that only a part is ever in memory.
    Events without a conv_id are one conversation, whose conv_id is null. Events of a message with
    equal ``seq`` follow each other by event, role and text.
    """
    columns = ["conv_id", "message", "event", "role", "text"]
    # A null would turn a batch's ids into inexact floats.
    known = events.withColumns({name: F.coalesce(F.col(name), F.lit(NO_ID)).cast("long") for name in ("conv_id", "message")})
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "event", "role", "text")
    rendered = ordered.select(*columns).mapInPandas(_render, RENDERED)
    return rendered.withColumn("conv_id", F.when(F.col("conv_id") != NO_ID, F.col("conv_id")))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a rendered part."""
    return [(unquote(role), unescape(body)) for role, body in TURN.findall(text)]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in DIGESTS.split(", ")]
    current, turns, learned, n_turns, loss_chars, chars = None, sha256(), sha256(), 0, 0, 0
    for batch in batches:
        done = []
        for conv_id, text, loss in zip(batch["conv_id"], batch["text"], batch["loss"]):
            if conv_id != current:
                if current is not None:
                    done.append((current, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
                current, turns, learned, n_turns, loss_chars, chars = conv_id, sha256(), sha256(), 0, 0, 0
            for role, body in read_turns(text):
                turns.update(f"{role}\n{body}\n".encode("utf-8", "surrogatepass"))
                n_turns += 1
            for span in loss:
                body = unescape(text[span["start"]:span["end"]])
                learned.update(body.encode("utf-8", "surrogatepass"))
                loss_chars += len(body)
            chars += len(text)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        last = (current, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars)
        yield pd.DataFrame([last], columns=columns)


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """What a reader finds in rendered conversations, one row each: the number of turns, a
    digest of all roles and texts, length and digest of the text under the loss, and the
    rendered length."""
    known = rendered.withColumn("conv_id", F.coalesce("conv_id", F.lit(NO_ID)))
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = ordered.select("conv_id", "text", "loss").mapInPandas(_digest, DIGESTS)
    return digests.withColumn("conv_id", F.when(F.col("conv_id") != NO_ID, F.col("conv_id")))
