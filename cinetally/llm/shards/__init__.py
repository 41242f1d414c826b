"""On-disk storage for token ids, with one searchable wavelet matrix per shard."""
