length(trim(question, ' ')) + length(trim(answer, ' ')) + length(trim(context, ' '))
