coalesce(trim(question, ' ') <> '' AND trim(answer, ' ') <> '' AND trim(context, ' ') <> '', false)
