"""Batch and streaming card transaction screening on Spark."""

from cardsieve.operators.screening import screen
from cardsieve.rules import Mode, Rules

__all__ = ["Mode", "Rules", "screen"]
