"""Chat formatting: turn-order checks, training segments and loss flags from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which turns may follow which.

    A turn is ``begin`` role ``body`` text ``end``. ``reserved`` lists further control strings of the
    model that a text must not smuggle in. ``order`` maps a state to the roles that may come next and
    the states they lead to; a conversation may end in the states of ``final``.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final: tuple[str, ...] = ("answered",)

    def controls(self) -> list[str]:
        """Longest first, so that none is cut by another it contains."""
        return sorted({self.begin, self.body, self.end, *self.reserved}, key=lambda c: (-len(c), c))


def escape(text: Column, template: ChatTemplate) -> Column:
    """Write ``&`` as ``&a;`` and the k-th control string as ``&k;``: no control string remains."""
    text = F.replace(text, F.lit("&"), F.lit("&a;"))
    for k, control in enumerate(template.controls()):
        text = F.replace(text, F.lit(control), F.lit(f"&{k};"))
    return text


def unescape(text: Column, template: ChatTemplate) -> Column:
    for k, control in enumerate(template.controls()):
        text = F.replace(text, F.lit(f"&{k};"), F.lit(control))
    return F.replace(text, F.lit("&a;"), F.lit("&"))


def _order_state(roles: Column, template: ChatTemplate) -> Column:
    """State of the turn-order machine after all roles; ``invalid`` is never left."""
    def move(state: Column, role: Column) -> Column:
        found = F.lit("invalid")
        for source, steps in template.order.items():
            for wanted, target in steps.items():
                found = F.when((state == source) & (role == wanted), target).otherwise(found)
        return found

    return F.aggregate(roles, F.lit("start"), move)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    Returns conv_id, n_turns, valid (the machine accepts the roles' order), segments, an array of
    (text, loss) to be trained on in order, and formatted, their texts as one string. Turns are
    ordered by number, null last, then role and text; repeated rows are turns of their own. A null
    role or text is empty. Conversations in a wrong order are formatted too, for the caller to
    judge. Rows with a null conv_id form one conversation.
    """
    clean = turns.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    chats = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.begin), escape(turn["role"], template), F.lit(template.body))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(escape(turn["text"], template), turn["role"].isin(*template.learned)), piece(F.lit(template.end), F.lit(False)))

    ready = chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _order_state(F.transform("turns", lambda t: t["role"]), template).isin(*template.final).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )
    return ready.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_chats(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Array of (role, text) read back from a formatted string."""
    turns = F.filter(F.split(formatted, _quoted(template.begin)), lambda turn, i: i > 0)

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, template.body, 1)
        rest = F.substr(turn, F.length(role) + len(template.body) + 1)
        return F.struct(unescape(role, template).alias("role"), unescape(F.substring_index(rest, template.end, 1), template).alias("text"))

    return F.transform(turns, read)


def _quoted(control: str) -> str:
    return "\\Q" + control + "\\E"


def chat_digests(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Fixed-size proof of what formatted conversations hold: turns, learned text and length.

    Everything is read back from the formatted output of :func:`format_chats`.
    """
    back = chats.withColumn("back", parse_chats(F.col("formatted"), template))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    told = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.withColumn("learned", learned).select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
