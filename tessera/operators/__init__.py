"""DataFrame-to-DataFrame operators. None collects table data, reads the
clock or calls the network; parameters arrive as arguments."""
