"""Models trained on the cleaned feeds: expense classification, risk, daily revenue and customer segmentation."""
