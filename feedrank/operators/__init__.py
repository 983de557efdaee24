"""DataFrame-to-DataFrame operators: feedback folding, popularity, text
features, similarity, collaborative filtering, feeds, cards and reports."""
