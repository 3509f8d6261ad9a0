"""Purchase amount models: features, training, evaluation, run tracking and scoring."""
