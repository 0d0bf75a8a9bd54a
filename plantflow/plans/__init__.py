"""Jobs taking (spark, root), with the reference SQL of their results beside them."""
