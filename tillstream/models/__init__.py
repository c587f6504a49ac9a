"""Models trained on Silver orders. Training always uses all rows, without sampling."""
