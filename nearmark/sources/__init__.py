"""Readers for tables, binary vector files, word-vector text and HDF5 arrays."""
