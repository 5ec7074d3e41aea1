"""Operations for preparing training text at scale: filtering, near-duplicate removal,
search over embeddings, source mixing and tokenization.

Each module holds one operation on DataFrames; `queries` applies them to the tables of a
source folder.
"""
