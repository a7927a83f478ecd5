"""Operations that turn a raw text corpus into training data: filtering, de-duplication, mixing and packing.

Each module holds one operation on any table with an id and a text column,
and the report that applies it to the stored ``documents`` or ``embeddings``.
"""
