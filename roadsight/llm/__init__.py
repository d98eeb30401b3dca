"""Operations for preparing language-model training data.

Each module holds one operation over a table of texts, vectors or messages.
The rest of the library does not depend on this package.
"""
