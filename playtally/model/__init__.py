"""The sales model: category indexes, the random forest, its evaluation and a linear alternative."""
