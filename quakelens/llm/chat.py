"""Chat records of different layouts as canonical turns, and one marked-up text per chat.

Records are JSON. Which of the known nested field paths a record fills is hashed
to a fingerprint, and the fingerprint selects the declarative mapping that turns
the record into turns of role and text. Unknown fields don't matter.

A turn is written as ``<|im_start|>role``, a new line, its text, ``<|im_end|>``
and a new line. Inside roles and texts, ``<|`` gets a backslash between its two
characters, and one more where it has backslashes there already, so that control
strings in a text can't end a turn and every text can be read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

#: All fields that the mappings below read.
RECORD = ("messages array<struct<role string, content string>>, "
          "conversations array<struct<from string, value string>>, "
          "system string, instruction string, input string, output string, "
          "prompt string, response string, completion string")
#: Role names of the layouts that have names of their own.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Field paths that a record fills, and the SQL expression that makes its turns."""

    paths: tuple[str, ...]
    turns: str


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


def _layouts() -> list[Layout]:
    asked = "concat_ws('\\n\\n', record.instruction, record.input)"
    found = [
        Layout(("messages[].content", "messages[].role"),
               "transform(record.messages, m -> named_struct('role', m.role, 'text', m.content))"),
        Layout(("conversations[].from", "conversations[].value"),
               "transform(record.conversations, m -> named_struct('role', m.from, 'text', m.value))"),
        Layout(("instruction", "output"), f"array({_turn('user', asked)}, {_turn('assistant', 'record.output')})"),
        Layout(("input", "instruction", "output"),
               f"array({_turn('user', asked)}, {_turn('assistant', 'record.output')})"),
        Layout(("prompt", "response"),
               f"array({_turn('user', 'record.prompt')}, {_turn('assistant', 'record.response')})"),
        Layout(("completion", "prompt"),
               f"array({_turn('user', 'record.prompt')}, {_turn('assistant', 'record.completion')})"),
    ]
    system = _turn("system", "record.system")
    return found + [Layout(tuple(sorted((*x.paths, "system"))), f"concat(array({system}), {x.turns})")
                    for x in found]


LAYOUTS = _layouts()


def _path_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _filled_paths(record: str) -> Column:
    """The known field paths that a parsed record fills, in order of their names."""
    plain = ("completion", "input", "instruction", "output", "prompt", "response", "system")
    nested = {"conversations": ("from", "value"), "messages": ("content", "role")}
    tests = {name: F.col(f"{record}.{name}").isNotNull() for name in plain}
    tests |= {f"{group}[].{field}": F.expr(f"exists({record}.{group}, turn -> turn.{field} is not null)")
              for group, fields in nested.items() for field in fields}
    return F.array_compact(F.array(*[F.when(tests[path], F.lit(path)) for path in sorted(tests)]))


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``records`` with ``turns``, an array of ``role, text``, instead of the JSON column.

    A null role or text becomes empty. ``turns`` is null where the record is no
    JSON object or fits no known layout, so that such rows can be told apart.
    """
    parsed = records.withColumn("record", F.from_json(record_col, RECORD))
    marked = parsed.withColumn("_layout", _path_hash(_filled_paths("record")))
    turns = F.coalesce(*[
        F.when(F.col("_layout") == _path_hash(F.array(*[F.lit(p) for p in layout.paths])), F.expr(layout.turns))
        for layout in LAYOUTS])
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    cleaned = F.transform(turns, lambda turn: F.struct(
        F.coalesce(names[turn["role"]], turn["role"], F.lit("")).alias("role"),
        F.coalesce(turn["text"], F.lit("")).alias("text")))
    kept = [c for c in records.columns if c not in (record_col, "turns")]
    return marked.withColumn("turns", cleaned).select(*kept, "turns")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted(chats: DataFrame) -> DataFrame:
    """``chats`` with ``segments``, ``text`` and ``turns`` replaced by them.

    ``text`` is the marked-up chat. ``segments`` cuts it into pieces of ``text,
    loss``: the loss mask is true on the texts of assistant turns and false on
    everything else. Line breaks in a role would end it, so they become spaces.
    """
    def pieces(turn: Column) -> Column:
        role = F.translate(turn["role"], "\n", " ")
        return F.array(
            F.struct(F.concat(F.lit(START), escape(role), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (role == TRAINED_ROLE).alias("loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")))

    segments = F.flatten(F.transform("turns", pieces))
    return chats.withColumn("segments", segments).withColumn(
        "text", F.array_join(F.transform("segments", lambda s: s["text"]), "")).drop("turns")


def read_turns(text: Column) -> Column:
    """The turns of a marked-up chat, as an array of ``role, text``."""
    marked = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(part: Column) -> Column:
        said = F.substring_index(part, END, 1)
        role = F.substring_index(said, "\n", 1)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(said, F.char_length(role) + 2)).alias("text"))

    return F.transform(marked, turn)


def conversation_records(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id, record``: rows by turn as one JSON record of messages per conversation.

    Turns follow their number; equal and null numbers follow role, then text.
    Repeated rows stay. A conversation becomes one text, so its turns meet in
    one row; that is the unit a model is trained on.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.array_sort(F.collect_list(row))
    messages = F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id, segments, text``: every conversation of a table of turns as a marked-up chat."""
    return formatted(canonical_turns(conversation_records(turns, id_col)))


def digests(chats: DataFrame) -> DataFrame:
    """What marked-up chats say, read back from them: number and digest of the turns, length
    and digest of the text under the loss mask, and length of the whole.

    Compare it with the same figures of the source to see that nothing was lost.
    """
    back = chats.withColumn("turns", read_turns(F.col("text"))).withColumn(
        "trained", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                            lambda s: unescape(s["text"])), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
