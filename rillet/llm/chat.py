"""One chat format for records in many layouts.

A record's layout is recognised by a fingerprint of its nested field paths,
which selects a declarative mapping to canonical turns. Turns are written with
control marks; whatever in a text looks like a control mark, of this or of
other common templates, is escaped and can be restored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "\n", "<|end|>\n"
#: Strings that chat templates treat as control marks; their first sign is escaped inside texts.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
_CODES = {"<": "%3C", "[": "%5B"}


@dataclass(frozen=True)
class Layout:
    """A record layout: its nested fields, how to read them, and its turns as SQL over the parsed record ``$``."""

    name: str
    fields: str
    schema: str
    turns: str

    def read(self) -> Column:
        """The canonical turns of column ``record``."""
        return F.expr(self.turns.replace("$.", f"from_json(record, '{self.schema}', map('maxStringLen', '{2**31 - 1}'))."))


_ROLE = "case {0} when 'human' then 'user' when 'gpt' then 'assistant' else coalesce({0}, '') end"
LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content: STRING, role: STRING>>>", "messages array<struct<role string, content string>>",
           "transform($.messages, m -> struct(coalesce(m.role, '') as role, coalesce(m.content, '') as text))"),
    Layout("dialogue", "OBJECT<conversations: ARRAY<OBJECT<from: STRING, value: STRING>>>", "conversations array<struct<`from` string, value string>>",
           f"transform($.conversations, m -> struct({_ROLE.format('m.from')} as role, coalesce(m.value, '') as text))"),
    Layout("prompt", "OBJECT<completion: STRING, prompt: STRING>", "prompt string, completion string",
           "array(struct('user' as role, coalesce($.prompt, '') as text), struct('assistant' as role, coalesce($.completion, '') as text))"),
    Layout("instruction", "OBJECT<instruction: STRING, output: STRING, system: STRING>", "system string, instruction string, output string",
           "array(struct('system' as role, coalesce($.system, '') as text), struct('user' as role, coalesce($.instruction, '') as text), "
           "struct('assistant' as role, coalesce($.output, '') as text))"),
)


def escape(text: Column) -> Column:
    """Percent signs and the first sign of every control mark as %XX."""
    text = F.replace(text, F.lit("%"), F.lit("%25"))
    for mark in CONTROLS:
        text = F.replace(text, F.lit(mark), F.lit(_CODES[mark[0]] + mark[1:]))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``, and the escaped line breaks of a role."""
    for sign, code in (*((s, c) for s, c in _CODES.items()), ("\n", "%0A"), ("%", "%25")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


#: A JSON string; possessive, so its length doesn't matter.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths; fields that are null count as text.

    Texts are blanked first: parsing for the paths alone has a limit on their length.
    """
    names = F.regexp_replace(record, rf"({_STRING}\s*:)|{_STRING}", "$1")
    fields = F.schema_of_variant(F.try_parse_json(F.regexp_replace(names, r":(?=\s*[,}])", ':""')))
    return F.xxhash64(F.replace(fields, F.lit("VOID"), F.lit("STRING")))


def format_chats(records: DataFrame) -> DataFrame:
    """(conv_id, layout, chat, mask) for every row of ``records`` (conv_id, record as JSON).

    ``chat`` is the formatted text. ``mask`` has one run (skip, take, rest) per
    turn: ``take`` characters count for the loss, which are the assistant's
    texts without any mark; the runs add up to the whole chat. A record that
    is null, no JSON or in no known layout has a null layout, chat and mask.
    An empty list of turns gives an empty chat. Repeated rows are formatted each.
    """
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for known in LAYOUTS:
        here = F.col("fields") == F.xxhash64(F.lit(known.fields))
        layout, turns = F.when(here, known.name).otherwise(layout), F.when(here, known.read()).otherwise(turns)
    own = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("%0A")), F.lit(BODY)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn"),
    ))
    return (
        records.select("conv_id", "record", fingerprint(F.col("record")).alias("fields"))
        .select("conv_id", layout.alias("layout"), turns.alias("turns")).select("conv_id", "layout", own.alias("turns"))
        .select(
            "conv_id", "layout",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("chat"),
            F.transform("turns", lambda t: F.struct(
                F.length(t["head"]).alias("skip"), F.when(t["learn"], F.length(t["text"])).otherwise(0).alias("take"),
                (F.when(t["learn"], 0).otherwise(F.length(t["text"])) + len(END)).alias("rest"),
            )).alias("mask"),
        )
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, chat, turns, learned) read back from formatted chats.

    ``turns`` holds (role, text) as they were before formatting; ``learned``
    is the unescaped text under the mask, nothing between its pieces.
    """
    pieces = F.slice(F.split("chat", r"<\|end\|>\n", -1), F.lit(1), F.size("mask"))
    body = lambda piece: F.substr(piece, F.instr(piece, BODY) + 1)
    head = lambda piece: F.substring_index(piece, BODY, 1)
    under = F.zip_with("pieces", "mask", lambda piece, run: F.substr(piece, run["skip"] + 1, run["take"]))
    return chats.select("conv_id", "chat", "mask", pieces.alias("pieces")).select(
        "conv_id", "chat",
        F.transform("pieces", lambda p: F.struct(
            unescape(F.substr(head(p), F.lit(len(START) + 1))).alias("role"), unescape(body(p)).alias("text")
        )).alias("turns"),
        unescape(F.array_join(under, "")).alias("learned"),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation what its formatted chat holds: turn count, hashes of its turns and of the learned text, lengths."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )
