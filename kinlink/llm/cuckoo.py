"""A cuckoo filter over live digests, backed by the digests themselves."""

from __future__ import annotations

SLOTS = 4
MOST_MOVES = 200


class CuckooIndex:
    """Digests (hex text) that can be found, added and withdrawn.

    Each digest has two buckets of four slots. A slot holds a 16-bit fingerprint and, beside it,
    the digest it stands for. A lookup compares fingerprints; only where one agrees is the
    digest itself compared, so an answer is always exact. When an addition finds no place
    after many moves, the table doubles and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self.buckets = 1 << max(0, buckets - 1).bit_length()
        self.marks = [0] * (self.buckets * SLOTS)
        self.digests: list[str | None] = [None] * (self.buckets * SLOTS)
        self.size = 0

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[-4:], 16) or 1
        first = int(digest[-20:-4], 16) & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def _slot(self, digest: str) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.digests[slot] == digest:
                    return slot
        return -1

    def __contains__(self, digest: str) -> bool:
        return self._slot(digest) >= 0

    def add(self, digest: str) -> bool:
        """Add a digest; False if it was there already."""
        if digest in self:
            return False
        self.size += 1
        self._place(digest)
        return True

    def remove(self, digest: str) -> bool:
        """Withdraw a digest; False if it was not there."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.marks[slot], self.digests[slot] = 0, None
        self.size -= 1
        return True

    def _place(self, digest: str) -> None:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.digests[slot] = mark, digest
                    return
        bucket = second
        for move in range(MOST_MOVES):
            slot = bucket * SLOTS + (mark + move) % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            digest, self.digests[slot] = self.digests[slot], digest
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.digests[slot] = mark, digest
                    return
        self._grow(digest)

    def _grow(self, homeless: str) -> None:
        stored = [*self.live(), homeless]
        self.__init__(2 * self.buckets)
        self.size = len(stored)
        for digest in stored:
            self._place(digest)

    def live(self) -> list[str]:
        return [d for d in self.digests if d is not None]
