"""Text preprocessing for language model training: filtering, deduplication, packing, sharding and archiving.

Every operator processes the full text of every row. It adds the columns listed in its docstring, overwriting any
with the same name, and preserves other columns and duplicate rows. Each task holds a few megabytes of text in
memory at a time, or a single document if that is larger. ``queries`` applies the operators to a directory of tables.

Nothing else in the library depends on this package.
"""
