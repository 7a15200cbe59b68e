"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import hmac

_ROUNDS = range(10)


class Permutation:
    """A pseudorandom permutation of ``range(size)``, independent for each key, tweak and size."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_bytes = (self._half_bits + 7) // 8
        self._mask = (1 << self._half_bits) - 1
        self._key = hmac.digest(key, f"{tweak} {size:x}".encode(), "sha256")

    def step(self, value: int, steps: int) -> int:
        """Return the value ``steps`` positions ahead in the permuted order, wrapping around.

        Unlike plain encryption, a single step has no fixed points. A step of -1 reverses it.
        """
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def encrypt(self, value: int) -> int:
        return self._walk(value, _ROUNDS)

    def decrypt(self, value: int) -> int:
        return self._walk(value, _ROUNDS[::-1])

    def _walk(self, value: int, rounds: range) -> int:
        """Cycle-walk until the value is in range, as the network's domain is up to 4x as large."""
        while True:
            left = value >> self._half_bits
            right = value & self._mask
            for round_idx in rounds:
                message = (
                    self._key
                    + bytes([round_idx])
                    + right.to_bytes(self._half_bytes, "big")
                )
                round_output = int.from_bytes(
                    hashlib.shake_256(message).digest(self._half_bytes), "big"
                )
                left, right = right, left ^ (round_output & self._mask)
            value = right << self._half_bits | left
            if value < self._size:
                return value
