"""An adaptive radix tree over byte strings of fixed-width parts, with totals of the strings below each node."""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """A node and the compressed path that leads to it: bytes ``start`` to ``end`` of the key of string ``row``.

    Children are laid out by their number: up to 16 in a row of first bytes that
    is searched, up to 48 behind an index of 256 bytes, and more in 256 slots.
    """

    __slots__ = ("row", "start", "end", "index", "kids", "totals", "least", "ends")

    def __init__(self, row: int, start: int, end: int) -> None:
        self.row, self.start, self.end = row, start, end
        self.index, self.kids = bytearray(), []
        self.totals, self.least, self.ends = [0, 0, 0], None, 0

    def child(self, byte: int) -> Node | None:
        if len(self.kids) == 256:
            return self.kids[byte]
        if len(self.index) == 256:
            return self.kids[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.kids[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Set a child; a full layout gives way to the next larger one."""
        if len(self.kids) == 256:
            self.kids[byte] = node
        elif len(self.index) == 256:
            if self.index[byte]:
                self.kids[self.index[byte] - 1] = node
            elif len(self.kids) < 48:
                self.kids.append(node)
                self.index[byte] = len(self.kids)
            else:
                slots = [self.kids[k - 1] if k else None for k in self.index]
                slots[byte] = node
                self.kids, self.index = slots, bytearray()
        elif (at := self.index.find(byte)) >= 0:
            self.kids[at] = node
        elif len(self.kids) < 16:
            self.index.append(byte)
            self.kids.append(node)
        else:
            index = bytearray(256)
            for k, b in enumerate(self.index):
                index[b] = k + 1
            self.index = index
            self.put(byte, node)


class RadixTree:
    """Strings added one by one; ``nodes`` gives the totals at every depth that is a multiple of ``width`` bytes."""

    def __init__(self, width: int) -> None:
        self.width, self.keys, self.root = width, [], Node(0, 0, 0)

    def add(self, key: bytes, member: int, ends: int, first: int, second: int) -> None:
        """Add a string of a member; ``ends``, ``first`` and ``second`` are summed, ``ends`` at the string's last node only."""
        row, node, at = len(self.keys), self.root, 0
        self.keys.append(key)
        while at < len(key):
            found = node.child(key[at])
            if found is None:
                found = Node(row, at, len(key))
                node.put(key[at], found)
                node, at = found, len(key)
                break
            path = self.keys[found.row][found.start : found.end]
            own = key[at : at + len(path)]
            if own != path:
                same = next((k for k, (a, b) in enumerate(zip(own, path, strict=False)) if a != b), len(own))
                upper = Node(found.row, found.start, found.start + same)
                node.put(key[at], upper)
                found.start += same
                upper.put(path[same], found)
                found = upper
            node, at = found, found.end
        node.totals = [node.totals[0] + 1, node.totals[1] + first, node.totals[2] + second]
        node.least = member if node.least is None else min(node.least, member)
        node.ends += ends

    def nodes(self) -> Iterator[tuple[int, int, int, int, int, int, int]]:
        """A string through the node, its depth in parts, the smallest member, strings, ending ones, and both sums."""
        order = [(self.root, None)]
        for node, _ in order:  # grows while it is read: parents come before children
            order.extend((kid, node) for kid in node.kids if kid is not None)
        for node, above in reversed(order):
            if above is not None:
                above.totals = [a + b for a, b in zip(above.totals, node.totals, strict=True)]
                above.least = node.least if above.least is None else min(above.least, node.least)
                for depth in range(node.start // self.width + 1, node.end // self.width + 1):
                    yield (node.row, depth, node.least, node.totals[0],
                           node.ends if depth * self.width == node.end else 0, node.totals[1], node.totals[2])
