"""DataFrame operators: loading, frequencies, rankings, parity, history upkeep, pages and messages."""
