round(0.30 * coalesce(faithfulness, 0) + 0.20 * coalesce(answer_relevancy, 0)
      + 0.25 * coalesce(context_precision, 0) + 0.25 * coalesce(context_recall, 0) + 1e-9, 4)
