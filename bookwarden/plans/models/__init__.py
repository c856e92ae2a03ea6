"""Statistical models of the book, trained on earlier data so that later data can serve as an out-of-time test set."""
