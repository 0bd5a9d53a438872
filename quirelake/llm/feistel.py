"""Keyed, format-preserving permutations of integers and strings."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """Shifts a value by `steps` positions along a keyed cycle over its whole domain.

    A Feistel network determines each value's position. A single step has no fixed points unless
    the domain has only one value, and a step of -1 inverts it.
    """

    key: bytes
    steps: int = 1

    def number(self, value: int, size: int, domain: str) -> int:
        """Permute an integer in [0, `size`). Each `domain` uses an independent cycle."""
        modulus = math.isqrt(size - 1) + 1
        domain_key = (
            hashlib.sha256(self.key).digest() + f"{domain}\0{size:x}\0".encode()
        )
        n_bytes = modulus.bit_length() // 8 + 17

        def round_function(round_index: int, half: int) -> int:
            message = domain_key + b"%d:%x" % (round_index, half)
            return int.from_bytes(hashlib.shake_256(message).digest(n_bytes))

        def encrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            return left * modulus + right

        def decrypt(number: int) -> int:
            left, right = divmod(number, modulus)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            return left * modulus + right

        # Cycle walking: the network permutes [0, modulus**2), so repeat until the result is in range.
        while (value := encrypt(value)) >= size:
            pass
        value = (value + self.steps) % size
        while (value := decrypt(value)) >= size:
            pass
        return value

    def choices(
        self, values: Sequence, options: Sequence[Sequence], domain: str
    ) -> list:
        """Permute values jointly as one mixed-radix number, keeping each within its options."""
        number, size = 0, 1
        for value, allowed_values in zip(values, options):
            number += allowed_values.index(value) * size
            size *= len(allowed_values)
        number = self.number(number, size, domain)
        permuted = []
        for allowed_values in options:
            number, index = divmod(number, len(allowed_values))
            permuted.append(allowed_values[index])
        return permuted

    def characters(self, text: str, alphabets: Sequence[str], domain: str) -> str:
        """Permute a whole string, preserving each character's alphabet and case.

        Characters outside `alphabets` are left unchanged.
        """
        lowercased = [char.lower() for char in text]
        options = [
            next((alphabet for alphabet in alphabets if char in alphabet), [char])
            for char in lowercased
        ]
        permuted = self.choices(lowercased, options, domain)
        cased = (
            new if old == lower else new.upper()
            for new, old, lower in zip(permuted, text, lowercased)
        )
        return "".join(cased)
