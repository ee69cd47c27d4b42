"""Chats of any known layout as training text with a loss mask.

Data sets keep chats in different shapes: a row for each turn, a list of
messages, or an instruction with its answer.  The set of nested field paths of
a record tells the shapes apart.  Its hash selects a declarative mapping that
turns the record into canonical turns (position, role, text); these are written
in one template, and the texts of the assistant are marked for the loss.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """Where a shape keeps its turns.

    ``turns`` lists pairs of role and text field; a role that starts with
    ``=`` is fixed.  With ``each``, the fields are those of the elements of
    that list; with ``position``, every row is one turn and has its place there.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    each: str = ""
    position: str = ""

    @property
    def paths(self) -> list[str]:
        fields = [f for pair in self.turns for f in pair if f[0] != "="] + [self.position] * bool(self.position)
        return [f"{self.each}[].{f}" if self.each else f for f in fields]


LAYOUTS = (
    Layout("turn rows", (("role", "text"),), position="turn"),
    Layout("messages", (("role", "content"),), each="messages"),
    Layout("message texts", (("role", "text"),), each="messages"),
    Layout("from and value", (("from", "value"),), each="conversations"),
    Layout("instruction", (("=user", "instruction"), ("=assistant", "output"))),
    Layout("instruction with input", (("=user", "instruction"), ("=user", "input"), ("=assistant", "output"))),
    Layout("prompt and completion", (("=user", "prompt"), ("=assistant", "completion"))),
    Layout("prompt and response", (("=user", "prompt"), ("=assistant", "response"))),
    Layout("prompted messages", (("=system", "system"), ("=user", "prompt"), ("=assistant", "response"))),
)

# Names that records of who a message is from use for the same roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Strings that steer a model when they stand in a prompt: an opening, a word and its closing.
CONTROL = r"(<\||</?|\[/?)(\\*)(im_start\|>|im_end\|>|endoftext\|>|s>|INST\])"
ESCAPED = r"(<\||</?|\[/?)\\(\\*)(im_start\|>|im_end\|>|endoftext\|>|s>|INST\])"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of nested field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


KNOWN = {fingerprint(x.paths): x for x in LAYOUTS}


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields of a type; ``[]`` stands for the elements of a list."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def _turns(layout: Layout, record: str = "") -> Column:
    """A list of (position, role, text) from a record with this layout."""
    at = (lambda name: F.col(f"{record}.`{name}`")) if record else (lambda name: F.col(f"`{name}`"))

    def turn(get, position: Column, pair: tuple[str, str]) -> Column:
        role = F.lit(pair[0][1:]) if pair[0][0] == "=" else get(pair[0]).cast("string")
        if pair[0] == "from":
            role = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for names in ROLE_NAMES.items() for x in names]), role), role)
        return F.struct(position.cast("long").alias("position"), role.alias("role"), get(pair[1]).cast("string").alias("text"))

    if layout.each:
        return F.transform(at(layout.each), lambda x, i: turn(lambda name: x[name], i, layout.turns[0]))
    if layout.position:
        return F.array(turn(at, at(layout.position), layout.turns[0]))
    return F.filter(
        F.array(*[turn(at, F.lit(i), pair) for i, pair in enumerate(layout.turns)]), lambda x: x["text"].isNotNull()
    )


def canonical_turns(chats: DataFrame, key: str) -> DataFrame:
    """Turns (key, position, role, text) of a table whose columns besides ``key`` have a known layout.

    Raises ValueError for an unknown layout, with the paths found.  A null
    text of a message counts as empty, a null optional field is no turn.
    """
    paths = field_paths(T.StructType([f for f in chats.schema.fields if f.name != key]))
    if (layout := KNOWN.get(fingerprint(paths))) is None:
        raise ValueError(f"no mapping for the fields {sorted(paths)}")
    return _exploded(chats, F.col(f"`{key}`"), key, _turns(layout))


def canonical_json_turns(chats: DataFrame, key: str, record: str) -> DataFrame:
    """Turns of JSON records of mixed layouts in the text column ``record``.

    Each record is matched by the fields it fills.  A record of no known
    layout, or broken JSON, gives one row without role and text, so that it
    can be found.
    """
    lists, fields = {}, []
    for x in LAYOUTS:
        if x.each:
            lists.setdefault(x.each, []).extend(f for f in x.turns[0] if f not in lists.get(x.each, []))
        elif not x.position:
            fields += [f for pair in x.turns for f in pair if f[0] != "=" and f not in fields]
    text = T.StringType()
    schema = T.StructType(
        [T.StructField(f, text) for f in fields]
        + [T.StructField(e, T.ArrayType(T.StructType([T.StructField(f, text) for f in names]))) for e, names in lists.items()]
    )
    read = chats.select(F.col(f"`{key}`"), F.from_json(F.col(f"`{record}`"), schema).alias("_r"))
    filled = [F.when(F.col(f"_r.`{f}`").isNotNull(), F.lit(f)) for f in fields]
    for e, names in lists.items():
        filled += [F.when(F.size(F.array_compact(F.col(f"_r.`{e}`.`{f}`"))) > 0, F.lit(f"{e}[].{f}")) for f in names]
    mark = F.sha2(F.array_join(F.array_sort(F.array_compact(F.array(*filled))), "\n"), 256)
    turns = F.lit(None).cast("array<struct<position:bigint,role:string,text:string>>")
    for known, layout in KNOWN.items():
        if not layout.position:
            turns = F.when(mark == known, _turns(layout, "_r")).otherwise(turns)
    return _exploded(read, F.col(f"`{key}`"), key, turns)


def _exploded(chats: DataFrame, key: Column, name: str, turns: Column) -> DataFrame:
    return chats.select(key.alias(name), F.explode_outer(turns).alias("t")).select(name, "t.position", "t.role", "t.text")


def escaped(text: Column) -> Column:
    """Put a backslash into every control string, after those that it has."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Take one backslash out of every escaped control string."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_chats(turns: DataFrame, key: str) -> DataFrame:
    """One row per chat: ``key``, ``formatted`` text and ``loss``, the spans that count for training.

    Turns come in order of position; ties by role and text.  A null role or
    text counts as empty.  Spans are start and end in code points and cover
    exactly the escaped texts of the assistant.  A chat is one text and so has
    to fit into a task.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"([\\\n])", r"\\$1")
    role = escaped(F.replace(role, F.lit("\n"), F.lit("n")))
    rows = turns.select(
        F.col(f"`{key}`").alias("_key"), "position", "role", "text",
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("_head"),
        escaped(F.coalesce("text", F.lit(""))).alias("_body"),
    )
    size = F.length("_head") + F.length("_body") + len(CLOSE)
    sofar = Window.partitionBy("_key").orderBy("position", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_at", F.coalesce(F.sum(size.cast("long")).over(sofar), F.lit(0).cast("long")))
    start = F.col("_at") + F.length("_head")
    loss = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), (start + F.length("_body")).alias("end")))
    parts = F.array_sort(F.collect_list(F.struct("_at", F.concat("_head", "_body", F.lit(CLOSE)).alias("part"))))
    return rows.groupBy(F.col("_key").alias(key)).agg(
        F.array_join(F.transform(parts, lambda x: x["part"]), "").alias("formatted"), F.array_sort(F.collect_list(loss)).alias("loss")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat, as they were before."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda x: F.length(x) > 0)

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(OPEN) + 1), F.length(part))
        cut = F.locate("\n", body)
        role = unescaped(F.substring(body, F.lit(1), cut - 1))
        role = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(role.alias("role"), unescaped(F.substring(body, cut + 1, F.length(body))).alias("text"))

    return F.transform(parts, turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and report what can be read back from the result.

    Columns: conv_id, n_turns, a digest of all roles and texts, number of
    characters and digest of the unescaped text under the loss mask, and the
    length of the formatted text.
    """
    chats = format_chats(canonical_turns(conversations.select("conv_id", "turn", "role", "text"), "conv_id"), "conv_id")
    turns = F.transform(F.col("turns"), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    masked = F.transform("loss", lambda x: unescaped(F.substring("formatted", (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int"))))
    return (
        chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("learned"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
