"""DataFrame operators: relational building blocks, windows, sessions and count panes."""
