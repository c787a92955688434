"""Writers: console preview and dump, per-batch folders, published messages, keyed tables."""
