"""Pure-Python reference implementation of the conversation prefix trie."""

from collections import Counter, defaultdict
from hashlib import sha256

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    """Return the ordered ``(role, text)`` turns for each non-null conversation ID."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def reference_trie(conversations):
    ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_node if node)
    leaf_counts, saved_tokens = Counter(), Counter()
    for node, ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return [
        (
            ids[0],
            len(node),
            ids_by_node[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            _hash_ids(
                conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
            ),
        )
        for node, ids in ids_by_node.items()
    ]


def _hash_ids(ids):
    return sha256(",".join(map(str, ids)).encode()).hexdigest()
