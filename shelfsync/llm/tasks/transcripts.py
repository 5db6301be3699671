"""Chat template definition and parsing of formatted conversations."""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

# The chat template: opening and closing tokens for each role's turns. Any other role name is
# written between the two NAMED_ROLE tokens. The first character of a special token never appears
# later in any special token, so none can form accidentally across a text boundary.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAMED_ROLE = ("[ROLE]", "[SAYS]")
NAMED_END = "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(token for pair in TURN_DELIMITERS.values() for token in pair),
    *NAMED_ROLE,
    NAMED_END,
)

_SPECIAL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")"
)
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in TURN_DELIMITERS.items()
}


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    segments = _SPECIAL_TOKEN_PATTERN.split(formatted)
    role = None
    for token, content in zip(segments[1::2], segments[2::2], strict=True):
        if token == NAMED_ROLE[0]:
            role = unescape(content)
        elif token == NAMED_ROLE[1] or token in _ROLE_BY_OPENING_TOKEN:
            yield _ROLE_BY_OPENING_TOKEN.get(token, role), unescape(content)


def fingerprint(parts: Iterator[dict]) -> Iterator[dict]:
    """Hash each conversation incrementally. Its parts must be contiguous and in order."""
    for (conv_id, branch), conversation_parts in groupby(
        parts, itemgetter("conv_id", "branch")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conversation_parts:
            stats["formatted_chars"] += len(part["text"])
            for role, text in parse_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                stats["n_turns"] += 1
            for span in part["loss_spans"]:
                text = unescape(part["text"][span["begin"] : span["end"]])
                loss_hash.update(text.encode())
                stats["loss_chars"] += len(text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, "branch": branch} | stats | digests
