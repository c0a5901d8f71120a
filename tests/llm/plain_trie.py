"""Pure Python reference implementation of a prefix trie."""

from collections import defaultdict
from hashlib import sha256

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def build_reference_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build a trie from each conversation's (role, text) turns as sorted ``NODE_COLUMNS`` rows."""
    node_conv_ids = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = {0: {}}
    node_text = {0: ""}
    depth_and_parent = {0: (0, None)}
    for conv_id, turns in sorted(conversations.items()):
        node = 0
        node_conv_ids[node].append(conv_id)
        for depth, turn in enumerate(turns, 1):
            parent = node
            node = children[node].setdefault(turn, len(children))
            children.setdefault(node, {})
            depth_and_parent[node], node_text[node] = (
                depth,
                node_conv_ids[parent][0],
            ), turn[1]
            node_conv_ids[node].append(conv_id)
        terminal_ids[node].append(str(conv_id))

    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(node_conv_ids, reverse=True):
        conv_ids, child_nodes = node_conv_ids[node], children[node].values()
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        num_tokens = len(node_text[node].encode().split())
        saved_tokens[node] = (len(conv_ids) - 1) * num_tokens + sum(
            saved_tokens[child] for child in child_nodes
        )
        digest = sha256(",".join(terminal_ids[node]).encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                *depth_and_parent[node],
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(rows)
