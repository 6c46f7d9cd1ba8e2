"""DataFrame-to-DataFrame transformations over bars, trades and the tables derived from them."""
