"""An in-memory adaptive radix tree (Leis, Kemper and Neumann, 2013), built by a single task for one block of keys.

Each node branches on one byte and stores its children in the smallest of four layouts that fits them.
Non-branching paths are compressed into the node's prefix. A key may be a prefix of another key.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node4:
    """Layout for up to 4 children, stored as parallel arrays of sorted key bytes and child nodes."""

    __slots__ = ("keys", "nodes")
    capacity = 4

    def __init__(self) -> None:
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        slot = self.keys.find(byte)
        return self.nodes[slot] if slot >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        slot = bisect_left(self.keys, byte)
        self.keys.insert(slot, byte)
        self.nodes.insert(slot, node)

    def items(self) -> list[tuple[int, Node]]:
        return list(zip(self.keys, self.nodes))


class Node16(Node4):
    """Layout for up to 16 children, looked up by binary search."""

    __slots__ = ()
    capacity = 16

    def get(self, byte: int) -> Node | None:
        slot = bisect_left(self.keys, byte)
        return (
            self.nodes[slot]
            if slot < len(self.keys) and self.keys[slot] == byte
            else None
        )


class Node48:
    """Layout for up to 48 children, with a lookup table from each byte to its child's 1-based slot."""

    __slots__ = ("nodes", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.slots, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.slots[byte] - 1] if self.slots[byte] else None

    def put(self, byte: int, node: Node) -> None:
        self.nodes.append(node)
        self.slots[byte] = len(self.nodes)

    def items(self) -> list[tuple[int, Node]]:
        return [
            (byte, self.nodes[slot - 1]) for byte, slot in enumerate(self.slots) if slot
        ]


class Node256:
    """Layout for up to 256 children, indexed directly by byte."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.nodes[byte] = node

    def items(self) -> list[tuple[int, Node]]:
        return [
            (byte, node) for byte, node in enumerate(self.nodes) if node is not None
        ]


_NEXT_LAYOUT = {Node4: Node16, Node16: Node48, Node48: Node256}


class Node:
    """A node with a compressed ``prefix``, the ``value`` of the key ending there, and ``children``.

    The root node represents the whole tree.
    """

    __slots__ = ("children", "prefix", "value")

    def __init__(self, prefix: bytes = b"", value: int | None = None) -> None:
        self.prefix = prefix
        self.value = value
        self.children = None

    def insert(self, key: bytes, value: int) -> None:
        node, depth = self, 0
        while True:
            if not key.startswith(node.prefix, depth):
                node._split(_common_prefix_length(node.prefix, key[depth:]))
            depth += len(node.prefix)
            if depth == len(key):
                node.value = value
                return
            child = node.children and node.children.get(key[depth])
            if child is None:
                node._adopt(key[depth], Node(key[depth + 1 :], value))
                return
            node, depth = child, depth + 1

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, int | None]]:
        """Yield each key prefix whose length is a multiple of ``width``, in byte order.

        Each item holds the output index of the parent prefix (``width`` bytes shorter), or -1; the prefix's last
        ``width`` bytes; and the value of the key that ends there, if any. Branches at unaligned depths yield no item.
        """
        stack, n_emitted = [(self, b"", -1)], 0
        while stack:
            node, pending, parent = stack.pop()
            pending += node.prefix
            for end in range(width, len(pending) + 1, width):
                yield parent, pending[end - width : end], (
                    node.value if end == len(pending) else None
                )
                parent, n_emitted = n_emitted, n_emitted + 1
            if node.children:
                remainder = pending[len(pending) - len(pending) % width :]
                stack += [
                    (child, remainder + bytes([byte]), parent)
                    for byte, child in reversed(node.children.items())
                ]

    def _split(self, length: int) -> None:
        child = Node(self.prefix[length + 1 :], self.value)
        child.children, byte = self.children, self.prefix[length]
        self.prefix, self.value, self.children = self.prefix[:length], None, None
        self._adopt(byte, child)

    def _adopt(self, byte: int, child: Node) -> None:
        layout = self.children or Node4()
        if type(layout) in _NEXT_LAYOUT and len(layout.nodes) == layout.capacity:
            entries = layout.items()
            layout = _NEXT_LAYOUT[type(layout)]()
            for entry in entries:
                layout.put(*entry)
        layout.put(byte, child)
        self.children = layout


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
