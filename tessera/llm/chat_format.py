"""Chat records of any known layout, formatted for training with a loss mask.

Collections name the same things differently: a prompt with a completion, an
instruction with an input and an output, a list of messages.  The shape of a
record, which is the paths of all its fields down to those inside lists, tells
its layout.  A hash of the shape selects the mapping that turns the record into
canonical turns; a mapping is a declaration, so a new layout is one more entry.

The template puts each turn between control strings.  A control string inside a
text is escaped, and unescaping gives the text back exactly: wherever a text has
``<``, any number of backslashes and ``|``, one more backslash is put in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How to read turns from the records of one shape.

    Either ``spoken`` lists (role, field) in order, or the list ``turns`` has an
    object per turn with the fields ``role`` and ``text``; ``roles`` renames roles.
    """

    shape: str
    spoken: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: tuple[tuple[str, str], ...] = ()

    def read(self, record: Column) -> Column:
        if not self.turns:
            said = [F.struct(F.lit(role).alias("role"),
                             F.try_variant_get(record, f"$.{field}", "string").alias("text"))
                    for role, field in self.spoken]
            return F.array(*said).cast(TURNS_TYPE)
        turns = F.try_variant_get(record, f"$.{self.turns}",
                                  f"array<struct<{self.role}: string, {self.text}: string>>")

        def turn(t: Column) -> Column:
            role = t[self.role]
            for old, new in self.roles:
                role = F.when(t[self.role] == old, new).otherwise(role)
            return F.struct(role.alias("role"), t[self.text].alias("text"))

        return F.transform(turns, turn).cast(TURNS_TYPE)


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", turns="messages", role="role", text="content"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", turns="conversations", role="from",
           text="value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("OBJECT<completion, prompt>", (("user", "prompt"), ("assistant", "completion"))),
    Layout("OBJECT<instruction, output>", (("user", "instruction"), ("assistant", "output"))),
    Layout("OBJECT<input, instruction, output>",
           (("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def shape(record: Column) -> Column:
    """All field paths of a parsed record, as nested names in alphabetical order without their types."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z_]+(\([0-9, ]*\))?", "")


def canonical_turns(record: str | Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a JSON record; missing where it is no JSON or of an unknown shape."""
    parsed = F.try_parse_json(record)
    found = F.xxhash64(shape(parsed))
    turns = F.lit(None).cast(TURNS_TYPE)
    for layout in layouts:
        turns = F.when(found == F.xxhash64(F.lit(layout.shape)), layout.read(parsed)).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``formatted``, the chat as training text, and ``loss``, what to learn of it.

    ``loss`` holds start and length, in characters, of each text that the
    assistant says.  A missing text is an empty one, a missing role has an
    empty name.  Role names are URL-encoded.  Both columns are missing where
    the layout is unknown; existing columns of these names are replaced.
    """
    parts = F.transform("_turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.url_encode(F.coalesce(t["role"], F.lit(""))), F.lit("\n")).alias("head"),
        escaped(F.coalesce(t["text"], F.lit(""))).alias("text"),
        F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("loss"))

    def add(sums: Column, part: Column) -> Column:
        start, length = sums["at"] + F.length(part["head"]), F.length(part["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(TURN_END)).alias("at"),
                        F.when(part["learned"], F.concat(sums["loss"], span)).otherwise(sums["loss"]).alias("loss"))

    return (records.withColumn("_turns", canonical_turns(record)).withColumn("_parts", parts)
            .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(
                p["head"], p["text"], F.lit(TURN_END))), ""))
            .withColumn("loss", F.aggregate("_parts", nothing, add)["loss"])
            .drop("_turns", "_parts"))


def read_chat(formatted: str | Column) -> Column:
    """The turns of a formatted chat, texts and role names as they were."""
    ends = F.split(formatted, r"<\|im_end\|>\n")
    whole = F.slice(ends, F.lit(1), F.size(ends) - 1)

    def turn(part: Column) -> Column:
        halves = F.split(F.substr(part, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(F.url_decode(halves[0]).alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(whole, turn)


def learned_text(formatted: str, loss: str) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(F.col(formatted), s["start"] + 1, s["length"]))), "")


def chat_report(records: DataFrame) -> DataFrame:
    """Format the chats (conv_id, record) and describe what can be read back from the result."""
    back = format_chats(records).select("conv_id", "formatted", read_chat("formatted").alias("turns"),
                                        learned_text("formatted", "loss").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
