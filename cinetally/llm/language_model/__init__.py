"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) for scoring documents.

The code uses Chinese restaurant process terminology. Each context (the previous token) has a
restaurant whose customers are the token occurrences that follow it, and whose dishes are word
types. Every table contributes one customer to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the vocabulary plus one unknown word.

Texts are tokenized by splitting on ASCII whitespace and lowercasing A to Z. Each document gets one
end token, which also serves as the context of its first token.
"""
