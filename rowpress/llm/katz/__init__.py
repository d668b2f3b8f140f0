"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)          if w follows h with count c > 0
             = weight(h) * P(w | h')        otherwise, where h' is h without its first word

    weight(h) = (1 - sum of P(w | h) over the seen w) / (1 - sum of P(w | h') over the same w)

Rare n-grams are not pruned. The probability mass discounted from unigrams is assigned to the unknown
word. If discounting removes no mass from a context, its total is incremented by one so that no text
has zero probability.
"""

from rowpress.llm.katz.model import KatzModel

__all__ = ["KatzModel"]
