"""DataFrame operators: feed decoding and keying, entity extraction, merges and
constraints, album statistics, keyset paging, like analytics and ordered
numbering."""
